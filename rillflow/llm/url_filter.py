"""URL filtering: explicit rules first, a word-based classifier for the rest.

Host names run words together. A unigram model of words, counted over the titles
of all pages, splits each label of a host into its most likely words (Viterbi).
Multinomial naive Bayes then scores the words of host and path. It learns what
sets hosts with a word of a seed list apart from all other pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.texts import stored
from rillflow.session import read_table

#: Host and start of path, with the verdict for what they fit.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Words that mark a host as unwanted while the classifier learns.
BLOCKED_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "loans", "pills", "poker", "porn", "spam", "viagra", "xxx")
#: Words are hashed into this many buckets, which bounds the model whatever the input.
BUCKETS = 1 << 17
MAX_WORD = 24
#: Share of all words that a word of the seed list has at least, and that an unknown word has before its length counts.
#: Neither depends on the size of the input, so a host is split alike in small and large ones.
SEED_SHARE, UNKNOWN_SHARE = 2e-4, 1e-5
LOWER = (bytes(range(65, 91)).decode(), bytes(range(97, 123)).decode())


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null. Of equally long ones, the first in alphabetical order."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), [-ord(c) for c in rule])):
        rule_host, slash, start = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def title_words(pages: DataFrame) -> DataFrame:
    """(word, n): how often each word of a-z occurs in the titles of all pages."""
    title = F.lower(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1))
    words = pages.select(F.explode(F.regexp_extract_all(title, F.lit("[a-z]+"), 0)).alias("word"))
    return words.where(F.length("word") <= MAX_WORD).groupBy("word").agg(F.count("*").alias("n"))


def split_words(label: str, counts: dict[str, float], total: int) -> list[str]:
    """The most likely split of a label into words.

    A known word has its share of all words. An unknown one has ``UNKNOWN_SHARE``,
    divided by ten for each letter, so that it is taken whole only when no known
    words explain it; a known word never has less. Of equally likely splits, the
    one with the longer last word wins.
    """
    def chance(word: str) -> float:
        unknown = math.log(UNKNOWN_SHARE) - len(word) * math.log(10)
        return max(math.log(counts[word] / total), unknown) if word in counts else unknown

    best = [(0.0, 0)]
    for end in range(1, len(label) + 1):
        best.append(max((best[start][0] + chance(label[start:end]), -start) for start in range(max(0, end - MAX_WORD), end)))
    words, end = [], len(label)
    while end:
        start = -best[end][1]
        words.append(label[start:end])
        end = start
    return words[::-1]


def segment_hosts(hosts: DataFrame, words: DataFrame, seed_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """(host, host_words) for every distinct host, from the counts (word, n) and words that are known in any case.

    Only words that occur inside a host's labels matter, so each host meets the
    word counts through a join on its substrings, and no vocabulary is broadcast.
    """
    hosts = hosts.select("host").distinct()
    total = max(words.agg(F.sum("n")).first()[0] or 0, 1)
    spans = hosts.select("host", F.explode(F.expr("sequence(1, greatest(length(host), 1))")).alias("start")).select(
        "host", F.explode(F.expr(f"transform(sequence(1, {MAX_WORD}), n -> substring(host, start, n))")).alias("word"))
    known = (spans.where(F.col("word").rlike("^[a-z]+$")).distinct().join(words, "word")
             .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known")))

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = []
            for host, pairs in zip(batch.column("host").to_pylist(), batch.column("known").to_pylist()):
                counts = dict(pairs or ())
                counts |= {word: max(counts.get(word, 0), SEED_SHARE * total) for word in seed_words}
                split.append([word for label in re.findall("[a-z]+|[^a-z.-]+", host)
                              for word in (split_words(label, counts, total) if label.isalpha() else [label])])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(split, pa.list_(pa.string()))],
                                             names=["host", "host_words"])

    return (hosts.join(known, "host", "left")
            .mapInArrow(segment, "host string, host_words array<string>"))


def fit_naive_bayes(learned: DataFrame) -> np.ndarray:
    """Log odds of ``blocked`` for each bucket of words, from (words, blocked).

    Spark adds up the counts; at most ``BUCKETS`` rows come back. Add-one
    smoothing; buckets without a word say nothing.
    """
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int")
    counts = np.zeros((2, BUCKETS))
    for row in (learned.select("blocked", F.explode("words").alias("word")).groupBy(bucket.alias("bucket"))
                .agg(F.count_if("blocked").alias("blocked"), F.count_if(~F.col("blocked")).alias("allowed")).collect()):
        counts[:, row.bucket] = row.blocked, row.allowed
    seen = counts.sum(axis=0) > 0
    shares = (counts + 1) / (counts.sum(axis=1, keepdims=True) + max(seen.sum(), 1))
    return np.where(seen, np.log(shares[0] / shares[1]), 0.0)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, blocked_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) for every row of ``pages``.

    The longest fitting rule decides. Elsewhere the classifier blocks when
    ``block_score``, the log odds of its words, is above zero; both verdicts are
    taken as equally likely beforehand. The score is null where a rule decided.
    A null URL, or one without ``://``, has an empty host and path. Other columns
    are ignored, and repeated rows are judged alike.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    hosts = stored(segment_hosts(urls, stored(title_words(pages)), blocked_words))
    path_words = F.expr("regexp_extract_all(lower(path), '[^/._=&-]+', 0)")
    urls = urls.join(hosts, "host").withColumn("words", F.concat("host_words", path_words))

    decided = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None)
    seeded = F.arrays_overlap("host_words", F.array(*map(F.lit, blocked_words)))
    odds = fit_naive_bayes(urls.select("words", seeded.alias("blocked")))

    @F.pandas_udf("double")
    def block_score(words: pd.Series) -> pd.Series:
        return words.map(lambda row: float(sum(odds[xxhash.xxh64_intdigest(w, 42) % BUCKETS] for w in row)))

    score = F.when(F.col("rule").isNull(), block_score("words"))
    return urls.withColumn("block_score", score).select(
        "page_id", "host", "path", "rule",
        F.coalesce(decided, F.when(F.col("block_score") > 0, "block").otherwise("allow")).alias("verdict"), "block_score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
