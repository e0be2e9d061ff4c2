"""Personal data in texts: proposed by patterns, selected by boosted trees.

Emails, IP addresses, card and phone numbers with a full valid format are
always reported.  Loose patterns propose further candidates, which may overlap:
access tokens, phone numbers without a country code, identity numbers, short
secrets after a word that announces them, and, at every place where one could
start and end, card numbers within longer runs of digits and account numbers (IBAN).
Boosted trees judge these by their format and the words before them, and a
threshold per kind, calibrated on rows kept out of the fit, selects.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A run of characters is tried from its first one only, or right after a match,
# and possessively, so that long runs without a match take linear time.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "token": r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+",
    "local_phone": r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "national_phone": r"(?<![0-9+])(?:0[1-9](?:[\x20.-]?[0-9]{2}){4}|\(?0[0-9]{1,4}\)?[\x20./-]{1,2}[0-9]{3,8}(?:[\x20-][0-9]{2,5}){0,2}"
    r"|0[0-9]{8,10}|[0-9]{2,4}(?:[\x20.-][0-9]{2,4}){2,4})(?![0-9])",
    "secret": r"(?i)(?<=(?:key|token|secret|password|passwd|pwd|bearer|auth)[\x22']?\x20?[:=\x20]\x20?[\x22']?)(?<![a-z0-9])(?!\w{20,}+(?:[\s\x22'<>,;:=]|$))[^\s\x22'<>,;:=]{6,}+",
    "run_card": r"(?<![0-9])(?=([0-9](?:[\x20-]?[0-9]){12,18}+[0-9]?))",
    "iban": r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+[A-Za-z0-9]?))",
}
# Where candidates found by their start alone may end.
ENDS = {
    "run_card": [rf"^[0-9](?:[\x20-]?[0-9]){{{n}}}(?![0-9])" for n in range(12, 19)],
    "iban": [
        rf"^[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n}}}{tail}(?![A-Za-z0-9])"
        for n in range(2, 8)
        for tail in ("", r"\x20?[A-Z0-9]{1,3}")
    ],
}
CUES = {
    "secret_cue": r"(?i)(key|token|secret|password|bearer|auth)[^A-Za-z0-9]{0,6}$",
    "contact_cue": r"(?i)(phone|tel|call|mobile|fax|contact)[^A-Za-z0-9]{0,6}$",
    "card_cue": r"(?i)(card|visa|credit|amex)( number| no)?[^A-Za-z0-9]{0,6}$",
    "identity_cue": r"(?i)(ssn|social security|identity|passport)( number| no)?[^A-Za-z0-9]{0,6}$",
    "other_cue": r"(?i)(order|invoice|part|item|page|sha|commit|checksum|isbn)[^A-Za-z0-9]{0,6}$",
}
CONTEXT = 24  # characters before a candidate that the trees see
TRAINING_ROWS = 14000
PRECISION = 0.98  # that a kind's threshold must reach on the rows kept out
KINDS = {k: i for i, k in enumerate((*BASE, *PROPOSED))}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_SPAN = "array<struct<kind:int,start:bigint,stop:bigint,value:string,before:string>>"


def _spans(kind: int, pattern: str) -> Column:
    """All matches of ``pattern`` in ``text`` with their places in code points."""
    found, between = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        stop = at + F.length(pair["value"])
        before = F.right(pair["gap"], F.lit(CONTEXT))
        span = F.struct(
            F.lit(kind).alias("kind"), at.alias("start"), stop.alias("stop"), pair["value"].alias("value"), before.alias("before")
        )
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    spans = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(F.col("text").rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def _windows(kind: int, pattern: str, ends: list[str]) -> Column:
    """Every value from a start that ``pattern`` looks ahead from to one of ``ends``; they may overlap."""
    # A first character before the text gives each start a piece of text before it.
    text = F.concat(F.lit(" "), "text")
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), F.split(text, pattern, -1)
    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit("").alias("before"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        before = F.right(F.concat(state["before"], pair["gap"]), F.lit(CONTEXT))
        values = F.filter(F.array(*[F.regexp_extract(pair["value"], end, 0) for end in ends]), lambda v: v != "")
        spans = F.transform(
            values,
            lambda v: F.struct(
                F.lit(kind).alias("kind"), at.alias("start"), (at + F.length(v)).alias("stop"), v.alias("value"), before.alias("before")
            ),
        )
        return F.struct(at.alias("at"), before.alias("before"), F.concat(state["spans"], spans).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    spans = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(F.col("text").rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _iban_rest(value: Column) -> Column:
    """An account number's remainder by 97, which is 1 where its check digits are right."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z")
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def _is_valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def features(kind: Column, value: Column, before: Column) -> dict[str, Column]:
    """What the trees see of a candidate: its format and the text before it."""
    length = F.length(value)

    def share(unwanted: str) -> Column:
        return F.length(F.regexp_replace(value, unwanted, "")) / length

    def flag(test: Column) -> Column:
        return test.cast("double")

    return {
        "kind": kind.cast("double"),
        "length": length.cast("double"),
        "digits": share("[^0-9]"),
        "upper": share("[^A-Z]"),
        "changes": F.size(F.regexp_extract_all(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]"), F.lit(0))) / length,
        "hex": flag(value.rlike("^[0-9a-f]+$")),
        "checked": flag(F.when(kind == KINDS["run_card"], _luhn(value)).when(kind == KINDS["iban"], _iban_rest(value) == 1).otherwise(False)),
        "card_form": flag(value.rlike(r"^(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5})$")),
        "trunk": flag(value.rlike(r"^\(?0[0-9]")),
        "date_or_ip": flag(value.rlike(r"^(?:[0-9]{4}[.-][0-9]{2}[.-][0-9]{2}|[0-9]{2}[.-][0-9]{2}[.-](?:[0-9]{2}){1,2}|[0-9]+(?:\.[0-9]+){3})$")),
    } | {name: flag(F.coalesce(before, F.lit("")).rlike(cue)) for name, cue in CUES.items()}


def training_candidates(spark: SparkSession) -> DataFrame:
    """Invented candidates with ``label`` 1 for personal data: formats and cues drawn at random."""
    rows = spark.range(0, TRAINING_ROWS, 1, 1)

    def draw(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(name)), F.lit(n))

    def pick(name: str, options: list[str]) -> Column:
        return F.element_at(F.array(*map(F.lit, options)), (draw(name, len(options)) + 1).cast("int"))

    def number(name: str, width: int) -> Column:
        return F.lpad(draw(name, 10**width).cast("string"), width, "0")

    noise = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(noise)), "[^A-Za-z0-9]", "")
    secret = F.substring(F.when(draw("form", 2) == 0, noise).otherwise(mixed), F.lit(1), (draw("width", 20) + 22).cast("int"))
    word = F.substring(F.translate(noise, "0123456789", "ghiklmnorst"[:10]), F.lit(1), (draw("width", 20) + 20).cast("int"))
    digits = F.concat(number("a", 9), number("b", 9), number("c", 5))
    sep = pick("sep", [" ", "-", "."])
    phone = F.concat(number("d", 3), sep, number("e", 3), sep, number("f", 4))
    identity = F.concat(number("d", 3), F.lit("-"), number("e", 2), F.lit("-"), number("f", 4))
    good = draw("label", 2) == 1
    plain = ["and the ", "see ", "", "was, "]
    odd = ["order ", "invoice no. ", "part: ", "item "]
    kind = F.col("id") % len(PROPOSED)
    value = F.when(kind == 0, F.when(good | (draw("sha", 3) == 0), secret).when(draw("sha", 3) == 1, word).otherwise(digits))
    value = value.when(kind == 1, phone).when(kind == 2, identity)
    pairs = F.concat(F.lit("0"), draw("p", 9) + 1, *[part for n in "qrst" for part in (sep, number(n, 2))])
    area = F.concat(F.lit("0"), number("u", 3), pick("slash", [" ", "/", "-"]), number("v", 7))
    day = F.concat_ws(".", *[F.lpad((draw(n, 28) + 1).cast("string"), 2, "0") for n in "wx"], F.concat(F.lit("20"), number("y", 2)))
    address = F.concat_ws(".", *[(draw(n, 156) + 100).cast("string") for n in "wxyz"])
    triples = F.concat(number("d", 3), sep, number("e", 3), sep, number("g", 3))
    form = draw("form", 4)
    trunk = F.when(form < 2, pairs).otherwise(area)
    national = F.when(good, F.when(form == 3, triples).otherwise(trunk)).otherwise(
        F.when(form == 0, day).when(form == 1, address).when(form == 2, triples).otherwise(trunk)
    )
    short = F.concat(F.substring(mixed, F.lit(1), (draw("width", 10) + 5).cast("int")), pick("mark", ["", "-", "!", "_"]), number("a", 3))
    plain_word = F.substring(word, F.lit(1), (draw("width", 10) + 6).cast("int"))
    stem = F.concat(number("a", 8), number("b", 7))
    last = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: _luhn(F.concat(stem, c.cast("string"))))[0]
    card = F.concat(stem, F.when(good | (form == 0), last).otherwise((last + 1 + draw("off", 9)) % 10).cast("string"))
    fours = F.regexp_replace(card, "(.{4})(?=.)", "$1 ")
    # A right last digit in groups that no card has is chance.
    odd_groups = F.regexp_replace(card, "^(.{2})(.{4})(.{4})(.{4})", "$1 $2 $3 $4 ")
    card = F.when(~good & (form == 0), odd_groups).when(draw("spaced", 2) == 0, card).otherwise(fours)
    country, account = pick("country", ["DE", "FR", "GB", "ES", "NL"]), F.substring(digits, F.lit(1), (draw("width", 12) + 11).cast("int"))
    right = 98 - _iban_rest(F.concat(country, F.lit("00"), account))
    check = F.lpad(F.when(good, right).otherwise((right + 1 + draw("off", 90)) % 97).cast("string"), 2, "0")
    iban = F.regexp_replace(F.concat(country, check, account), "(.{4})(?=.)", "$1 ")
    value = value.when(kind == 3, national).when(kind == 4, F.when(good, short).otherwise(plain_word)).when(kind == 5, card).otherwise(iban)
    cue = F.when(kind == 0, pick("cue", ['token = "', "api key: ", "password=", "secret: ", "", "the "]))
    cue = cue.when(kind == 1, pick("cue", ["phone: ", "call ", "tel. ", *plain])).when(kind == 2, pick("cue", ["SSN ", "identity no: ", *plain]))
    # Three groups without a leading zero are a phone number only where the text says so.
    cue = cue.when((kind == 3) & (form == 3), pick("cue", ["phone: ", "call ", "tel. "])).when(kind == 3, pick("cue", ["phone: ", "tel. ", *plain]))
    announced = pick("cue", ['token = "', "api key: ", "password=", "secret: ", "password "])
    cue = cue.when(kind == 4, announced).when(kind == 5, pick("cue", ["card: ", "4556 ", *plain])).otherwise(pick("cue", ["account ", *plain]))
    # A hash named as a checksum or commit is no secret; numbers of orders and parts are no phones.
    before = F.when(good, cue).when(kind == 0, F.when(draw("sha", 3) == 0, pick("cue", ["commit ", "sha: ", "checksum "])).otherwise(pick("cue", plain)))
    before = before.when((kind == 3) & (form < 3), pick("cue", plain)).when(kind == 4, announced)
    before = before.when(kind > 4, pick("cue", ["card: ", "4556 ", "account ", *plain])).otherwise(pick("cue", odd))
    return rows.select("id", (kind + len(BASE)).cast("int").alias("kind"), value.alias("value"), before.alias("before"), good.cast("double").alias("label"))


def _tree(node, values: list[Column]) -> Column:
    """The prediction of a fitted regression tree as an expression."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    left, right = _tree(node.leftChild(), values), _tree(node.rightChild(), values)
    return F.when(values[split.featureIndex()] <= split.threshold(), left).otherwise(right)


def margin(model: GBTClassificationModel, values: list[Column]) -> Column:
    trees = [_tree(t._call_java("rootNode"), values) * w for t, w in zip(model.trees, model.treeWeights)]
    return reduce(Column.__add__, trees)


def fit_selector(spark: SparkSession) -> tuple[GBTClassificationModel, dict[int, float]]:
    """The fitted trees and the lowest margin to accept for each proposed kind."""
    rows = training_candidates(spark)
    named = features(F.col("kind"), F.col("value"), F.col("before"))
    rows = rows.select("id", "label", *[c.alias(n) for n, c in named.items()])
    rows = VectorAssembler(inputCols=list(named), outputCol="features").transform(rows).cache()
    model = GBTClassifier(maxIter=12, maxDepth=5, seed=1).fit(rows.where("id % 4 > 0"))
    held = rows.where("id % 4 = 0").select("kind", "label", margin(model, [F.col(n) for n in named]).alias("margin")).collect()
    rows.unpersist()
    cuts = {}
    for kind in range(len(BASE), len(BASE) + len(PROPOSED)):
        mine = [r for r in held if r["kind"] == kind]
        precise = []
        for cut in {r["margin"] for r in mine}:
            labels = [r["label"] for r in mine if r["margin"] >= cut]
            if sum(labels) >= PRECISION * len(labels):
                precise.append(cut)
        cuts[kind] = min(precise, default=float("inf")) - 1e-9
    return model, cuts


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: base spans and selected candidates by kind, then start.

    A null text counts as empty.  Rows are judged one by one, so repeated rows,
    ties and null ids need no care.  A column ``found`` of ``docs`` is replaced.
    """
    model, cuts = fit_selector(docs.sparkSession)
    base = [F.filter(_spans(i, p), _is_valid(k)) for i, (k, p) in enumerate(BASE.items())]

    def judged(span: Column) -> Column:
        seen = F.array(*features(span["kind"], span["value"], span["before"]).values())
        return F.struct(*[span[n].alias(n) for n in ("kind", "start", "stop")], seen.alias("seen"))

    def selected(span: Column) -> Column:
        score = margin(model, [span["seen"][i] for i in range(model.numFeatures)])
        return score >= F.element_at(F.array(*[F.lit(c) for c in cuts.values()]), span["kind"] - len(BASE) + 1)

    proposed = [_windows(KINDS[k], p, ENDS[k]) if k in ENDS else _spans(KINDS[k], p) for k, p in PROPOSED.items()]
    more = F.filter(F.transform(F.concat(*proposed), judged), selected)

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(*[s[n].alias(n) for n in ("kind", "start", "stop")]))

    def new(span: Column) -> Column:
        return ~F.exists("found", lambda b: (b["start"] == span["start"]) & (b["stop"] == span["stop"]))

    none = F.array().cast("array<struct<kind:int,start:bigint,stop:bigint>>")
    found = docs.withColumn("found", F.coalesce(places(F.concat(*base)), none))
    return found.withColumn("found", F.concat("found", F.coalesce(F.filter(places(more), new), none)))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each found span replaced by its kind in brackets; overlapping spans become one.

    ``n_chars`` follows where a text changes; texts without findings, null ones included, stay.
    """
    names = F.array(*[F.lit(f"[{k}]") for k in (*BASE, *PROPOSED)])
    found = personal_data(docs)
    places = F.array_sort(F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        parts = F.concat(state["parts"], F.array(gap, F.element_at(names, s["kind"] + 1)))
        return F.struct(
            F.greatest(state["at"], s["stop"]).alias("at"),
            F.when(s["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"),
        )

    def finish(state: Column) -> Column:
        tail = F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.length("text"))
        return F.concat(F.array_join(state["parts"], ""), tail)

    hit = F.size("found") > 0
    text = F.when(hit, F.aggregate(places, start, add, finish)).otherwise(F.col("text"))
    out = found.withColumn("clean", text)
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(hit, F.length("clean").cast("long")).otherwise(F.col("n_chars"))
    return out.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every stored document."""
    found = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in (*BASE, *PROPOSED)])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")

    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(BASE)]
    base = listed(F.filter("found", lambda s: s["kind"] < len(BASE)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
