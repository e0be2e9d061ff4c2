"""Fingerprint groups against a plain comparison of all pairs."""

import xxhash

from txrisk.llm.simhash import distinct_documents, linked_groups, near_duplicates


def plain(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    base = " ".join(f"word{i % 97} x{i}" for i in range(400))
    texts = [base, base + " tail", base.replace("x7 ", "y7 "), base, "One two", "one TWO", None, "", " \t", "other text here now"]
    texts += [base.replace(f"x{i} ", f"z{i} ") for i in range(20, 60)]
    rows = [(i, t, "a") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits string")).collect()}
    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d"), (1, "A b c D"), (1, "other words entirely"), (1, "other words entirely"), (None, "x y z"), (None, "x Y z"), (4, None), (5, "")]
    kept = distinct_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted(((r.doc_id, (r.text or "").lower()) for r in kept.collect()), key=str)
    assert got == [(1, "a b c d"), (1, "other words entirely"), (4, ""), (None, "x y z")]


def test_links_between_groups_are_found(spark):
    # One chain of fingerprints three bits apart, among many others near its middle.
    chain = [0]
    for i in range(0, 60, 3):
        chain.append(chain[-1] | 0b111 << i)
    crowd = [chain[10] ^ (1 << i) ^ (1 << j) for i in range(40, 62) for j in range(i)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in chain + crowd + [0x5555555555555555]})
    nodes = spark.createDataFrame([(v, (v,)) for v in values], "bits long, label struct<bits:long>")
    got = {r.bits: r.label.bits for r in linked_groups(nodes).collect()}
    assert set(got) == set(values)
    assert {got[v] for v in chain + crowd} == {0}
    assert got[0x5555555555555555] == 0x5555555555555555
