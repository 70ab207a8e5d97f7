"""Quality rules that vote, weighed by how far they agree.

Each rule calls a text good, bad or abstains. No text is labelled: expectation
maximisation finds how often each rule votes each way on good texts and on texts
with each defect, and so the probability that a text with given votes is good.
Each defect has several rules that measure it in different ways. At the start, a
text has a defect if two of its rules say so, and is good otherwise. So a rule
that objects alone is outvoted, whether it does so on few texts or on many, and
a defect that its rules confirm counts, however common it is. Texts are counted
by their votes first, so the fit sees one row for each combination of votes,
whatever the number of texts, and still covers them all. Repeated texts count
each time.

Texts that fail the base rules (too few words, too much repetition) are always
rejected. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.texts import covered, documents, stored, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
BLANKS_AND_TAILS = bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)])  # UTF-8: bytes after the first of a character
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_odd_ends", "n_stutters", "n_loud_words", "n_long")
PLAIN_ENDS = b""".,;:!?'")]}-/"""  # marks that end a word of plain text; letters and digits do too
# Texts assumed before counting, the same for any number of texts: bad votes, abstentions and good votes on good texts and on texts with a defect.
ASSUMED = np.array([[0.01, 0.01, 1.0], [0.1, 0.01, 0.01]])
# Rule: (defect, measure, good up to, bad from); between the two it abstains.
RULES = {
    "symbols": ("symbols", "n_symbols / n_words", 0.02, 0.1),
    "word_ends": ("symbols", "n_odd_ends / n_words", 0.02, 0.1),
    "repetition": ("repetition", "n_repeat_words / n_words", 0.15, 0.35),
    "stutters": ("repetition", "n_stutters / n_words", 0.02, 0.1),
    "repeated_lines": ("repetition", "n_dup_lines * 20 / n_words", 0.05, 0.5),
    "capitals": ("shouting", "n_upper / word_chars", 0.12, 0.3),
    "loud_words": ("shouting", "n_loud_words / n_words", 0.1, 0.3),
    "marks": ("shouting", "n_marks / n_words", 0.05, 0.2),
    "word_length": ("no words", "abs(word_chars / n_words - 6)", 3.0, 5.0),
    "long_words": ("no words", "n_long / word_chars", 0.05, 0.3),
}


def counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    _, which, times = np.unique(window_hashes(word_hashes(words), 3), return_inverse=True, return_counts=True)
    repeated = covered(np.flatnonzero(times[which] > 1), 3, len(words)) if len(which) else np.zeros(1)
    ends = b"".join([w[-1:] for w in words]).translate(None, PLAIN_ENDS)
    return (len(words), len(text.translate(None, BLANKS_AND_TAILS)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), int(repeated.sum()),
            len(text) - len(text.translate(None, bytes(range(65, 91)))), text.count(b"!") + text.count(b"?"),
            sum(not (c > 127 or chr(c).isalnum()) for c in ends), sum(map(eq, words, words[1:])),
            sum(w.isupper() and len(w) > 1 for w in words), sum(len(w) for w in words if len(w) > 40))


def weigh(votes: np.ndarray, times: np.ndarray, passes: int = 100) -> np.ndarray:
    """Probability that each combination of ``votes`` (-1 bad, 0 abstained, 1 good), seen ``times`` often, is good."""
    defects = sorted({defect for defect, *_ in RULES.values()})
    found = np.stack([(votes[:, [r[0] == d for r in RULES.values()]] < 0).sum(1) > 1 for d in defects], 1)
    kinds = np.column_stack([~found.any(1), found / np.maximum(1, found.sum(1, keepdims=True))]).astype(float)
    for _ in range(passes):
        likely = np.zeros(kinds.shape)
        for kind, weight in enumerate((times[:, None] * kinds).T):
            likely[:, kind] = np.log(weight.sum() + 1)
            for rule in votes.T:
                seen = np.array([weight[rule == v].sum() for v in (-1, 0, 1)]) + ASSUMED[min(kind, 1)]
                likely[:, kind] += np.log(seen / seen.sum())[rule + 1]
        kinds = np.exp(likely - likely.max(1, keepdims=True))
        kinds /= kinds.sum(1, keepdims=True)
    return kinds[:, 0]


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed, good (probability) and kept of each document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([counts(t) for t in b.column("text").to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *map(pa.array, found.T.copy())], ["doc_id", *COUNTS])

    measures = documents(docs).mapInArrow(measure, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))
    for name, (_, measure_sql, good, bad) in RULES.items():
        value = F.expr(measure_sql.replace("/ n_words", "/ greatest(n_words, 1)").replace("/ word_chars", "/ greatest(word_chars, 1)"))
        measures = measures.withColumn(f"vote_{name}", F.when(value <= good, 1).when(value >= bad, -1).otherwise(0))
    rules = [f"vote_{name}" for name in RULES]
    voted = stored(measures.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "votes")
    seen = voted.groupBy(*rules).count().orderBy(*rules).collect()  # 3 ** rules rows at most
    votes = np.array([r[:-1] for r in seen], np.int64).reshape(-1, len(rules))
    good = weigh(votes, np.array([r[-1] for r in seen], np.float64))
    weighed = docs.sparkSession.createDataFrame(
        [(*map(int, v), float(g)) for v, g in zip(votes, good, strict=True)], ", ".join(f"{r} int" for r in rules) + ", good double")
    return voted.join(F.broadcast(weighed), rules).withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))
