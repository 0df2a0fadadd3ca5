"""Rule-based document quality with a short-circuit cascade.

Every document gets its base statistics. Documents that pass the base limits
then meet a cascade of further rules, which stops at the first rule that
rejects. What a rule costs and how often it rejects is measured on a sample
first; rules with the most rejections per second of work run first. The order
changes only the time taken, never the verdict: a document is kept when no rule
rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.texts import documents, repeated_lines, repeated_trigram_words, text_bytes
from rillflow.session import read_table

#: Fewest words, and largest percentage of words in repeated three-word windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = UPPER + UPPER.lower()
#: Documents on which the cascade's order is measured, about.
SAMPLE_ROWS = 2000

STATISTICS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()),
                        ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
                        ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())])
STATISTICS_DDL = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                  "n_repeat_words bigint, base_failed boolean, kept boolean")


def symbol_heavy(text: bytes, words: list[bytes]) -> bool:
    """More than one mark-up symbol for every ten words."""
    return 10 * (len(text) - len(text.translate(None, SYMBOLS))) > len(words)


def shouting(text: bytes, words: list[bytes]) -> bool:
    """More than half of the ASCII letters are capitals."""
    letters = len(text) - len(text.translate(None, LETTERS))
    return 2 * (len(text) - len(text.translate(None, UPPER))) > letters > 0


def exclaiming(text: bytes, words: list[bytes]) -> bool:
    """More than one exclamation mark for every four words."""
    return 4 * text.count(b"!") > len(words)


def odd_word_length(text: bytes, words: list[bytes]) -> bool:
    """Words of under 2 or over 25 bytes on average: stray characters or unbroken data."""
    return not 2 * len(words) <= sum(map(len, words)) <= 25 * len(words)


def mostly_repeated_lines(text: bytes, words: list[bytes]) -> bool:
    """More than half of the lines repeat an earlier line."""
    lines, repeated = repeated_lines(text)
    return 2 * repeated > lines


def few_distinct_words(text: bytes, words: list[bytes]) -> bool:
    """Under one distinct word in twenty; in texts of over 1000 words, under 50 distinct words."""
    return len(set(words)) < min(50, len(words) // 20)


RULES: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "symbol_heavy": symbol_heavy,
    "shouting": shouting,
    "exclaiming": exclaiming,
    "odd_word_length": odd_word_length,
    "mostly_repeated_lines": mostly_repeated_lines,
    "few_distinct_words": few_distinct_words,
}


def by_gain(measured: dict[str, tuple[float, int]]) -> list[str]:
    """Rule names from (seconds, rejections), the one with most rejections per second first; unmeasured ones last."""
    gain = {name: rejected / (seconds + 1e-9) for name, (seconds, rejected) in measured.items()}
    return sorted(RULES, key=lambda name: -gain.get(name, 0.0))


def cascade_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names in the order of the cascade, measured on a sample.

    Each rule runs on every sampled document that passes the base limits, since the
    cascade meets no others. Only its total time and number of rejections come back.
    Without documents the rules keep their listed order.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0)
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                words = text.split()
                if fails_base_limits(len(words), repeated_trigram_words(words)):
                    continue
                for name, rejects in RULES.items():
                    began = time.perf_counter()
                    rejected[name] += rejects(text, words)
                    seconds[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(RULES), "seconds": list(seconds.values()),
                                          "rejected": list(rejected.values())})

    rows = docs.count()
    sample = docs.select("text").sample(min(1.0, sample_rows / max(rows, 1)), seed=7)
    measured = (sample.mapInArrow(measure, "rule string, seconds double, rejected bigint")
                .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")))
    return by_gain({row.rule: (row.seconds, row.rejected) for row in measured.collect()})


def fails_base_limits(n_words: int, repeated_words: int) -> bool:
    """Too few words, or too many of them in repeated three-word windows."""
    return n_words < MIN_WORDS or 100 * repeated_words > MAX_REPEATED_PERCENT * n_words


def judge_text(text: bytes, rules: list[Callable[[bytes, list[bytes]], bool]]) -> tuple:
    """Base statistics of a text, whether they fail the base limits, and whether it is kept."""
    words = text.split()
    n_words, repeats = len(words), repeated_trigram_words(words)
    continuation_bytes = len(text) - len(text.decode("utf-8", "replace"))
    failed = fails_base_limits(n_words, repeats)
    return (n_words, sum(map(len, words)) - continuation_bytes, len(text) - len(text.translate(None, SYMBOLS)),
            repeated_lines(text)[1], repeats, failed, not failed and not any(rejects(text, words) for rejects in rules))


def judge_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Base statistics and verdict, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has no words and fails the base limits. Null ids and repeated
    rows are judged like any other row.
    """
    docs = documents(docs)
    rules = [RULES[name] for name in cascade_order(docs, sample_rows)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge_text(text, rules) for text in text_bytes(batch.column("text"))]
            columns = list(zip(*rows)) or [()] * (len(STATISTICS) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(STATISTICS)[1:]))],
                schema=STATISTICS)

    return docs.mapInArrow(judge, STATISTICS_DDL)


def keep_good_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows that pass all rules, with all their columns; rows without text go."""
    rules = [RULES[name] for name in cascade_order(docs, sample_rows)]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            yield batch.filter(pa.array([judge_text(text, rules)[-1] for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
