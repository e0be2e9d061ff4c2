"""Token counts of texts under a unigram vocabulary.

The distinct words of a batch are walked in sorted order, which is a
depth-first walk of their trie: the best score and token count at each prefix
are computed once and shared by all words below it.  The count where a word
ends is stored, and a document's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"  # stands for the white space before a word
_CACHED = 1 << 20


def load_scores(path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces, which it lists by falling frequency (Zipf's law)."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not any(test(i) for test in special)]
    total = math.log(sum(1 / (i + 10) for i in range(len(pieces))))
    return {p: -math.log(i + 10) - total for i, p in enumerate(pieces)}


def terminal_counts(words: set[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens in the best segmentation of each word; characters without a piece count their bytes."""
    longest = max(map(len, scores))
    unknown = min(scores.values()) - 10
    counts, last = {}, ""
    best, tokens = [0.0], [0]
    for word in sorted(words):
        shared = len(os.path.commonprefix((last, word)))
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            n_bytes = len(word[end - 1].encode("utf-8", "replace"))
            top, n = best[end - 1] + unknown * n_bytes, tokens[end - 1] + n_bytes
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, n = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(n)
        counts[word] = tokens[-1]
        last = word
    return counts


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row.

    Null, empty and white-space texts have no tokens; repeated rows and null ids
    stay; extra columns are ignored.  ``vocabulary`` is the path of a
    vocabulary file that every executor can read.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, known = load_scores(vocabulary), {}
        for batch in batches:
            texts = [[SPACE + w for w in (t or "").split()] for t in batch["text"]]
            if len(known) > _CACHED:
                known = {}
            known |= terminal_counts({w for words in texts for w in words} - known.keys(), scores)
            sums = [sum(map(known.__getitem__, words)) for words in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": [len(w) for w in texts], "n_tokens": sums})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_words long, n_tokens long")


def count_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all stored documents, by the vocabulary in the folder TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
