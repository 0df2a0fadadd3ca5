"""Each corpus operator against a plain reading of its rule, on small texts made up for the test."""

import hashlib
import itertools
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from rillflow.llm import (components, decontamination, line_dedup, packing, quality_classifier, quality_rules, sharding,
                          simhash, substring_dedup, suffix_dedup, url_filter, windows)

DOCUMENTS = "doc_id bigint, text string, lang string, source string, size bigint, packed string"


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéfg", k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    shared, long = prose(1, 70), prose(2, 3000)
    texts = [None, "", " \n\t ", "one", long, long, long + " more", shared, prose(3, 60) + " " + shared, shared + "\n" + prose(4, 90),
             prose(5, 30) + " " + prose(5, 30), "same words " * 200]
    rows = [(i, text, None, f"site{i % 3}", None, "clash") for i, text in enumerate(texts)]
    return [*rows, rows[9], (9, prose(6, 40) + shared, None, None, None, None), (None, shared, None, None, 1, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


def words_of(text):
    return (text or "").encode().split()


def test_simhash_groups_equal_all_pairs(docs, rows):
    def fingerprint(text):
        words = words_of((text or "").lower())
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    marks = [fingerprint(row[1]) for row in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], m, smallest[g]) for r, m, g in zip(rows, marks, group))
    found = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == expected


def test_close_fingerprints_are_found_once(spark):
    rng = random.Random(3)
    prints = {0}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4, 5)}
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint bigint")
    found = Counter(frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in simhash.close_pairs(frame).collect())
    assert found == Counter(frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4)


def test_index_of_fingerprints_is_never_broadcast(spark, capsys):
    simhash.close_pairs(spark.range(2000).select(F.xxhash64("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_of_each_group_stays(docs, no_docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.collect()]
    assert 4 in ids and not {5, 6} & set(ids)
    components = simhash.components_of(simhash.fingerprints(docs)).select("component").distinct()
    assert len(ids) == components.count()
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_unique_texts_stay_when_ids_repeat_or_are_missing(spark):
    original, own = prose(20, 80), [prose(seed, 80) for seed in range(21, 25)]
    # Made-up rows: ids 1 and 2 hold a copy and a text of their own, and so do rows without an id.
    rows = [(0, original), (1, original), (1, own[0]), (2, own[1]), (2, original), (None, original), (None, own[2]), (None, own[3]), (None, own[3])]
    for _ in range(3):
        kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        assert Counter(map(tuple, kept)) == Counter([(0, original), (1, own[0]), (2, own[1]), (None, own[2]), (None, own[3])])


def test_time_grows_with_the_lines_of_copied_pages(spark):
    seconds = []
    for count in 2000, 8000:
        page = "\n".join(f"line {i} of the page" for i in range(count))
        rows = [(None if i % 2 else i, page + f"\n{prose(i, 5)}", f"site{i}") for i in range(12)]
        began = time.monotonic()
        found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
        seconds.append(time.monotonic() - began)
        assert Counter(map(tuple, found)) == Counter(rows)
    assert seconds[1] < 4 * seconds[0] + 2


def test_lines_on_many_sites_equal_a_plain_count(spark):
    rng = random.Random(8)
    lines = [f"shared line {i}" for i in range(30)]
    # Made-up pages of four own lines and up to three shared ones; ids and sites can be missing.
    rows = [(i if i % 9 else None, "\n".join([prose(1000 + 4 * i + j, 6) for j in range(4)] + rng.sample(lines[:1 + i % 30], min(3, 1 + i % 30))),
             f"site{rng.randrange(25)}" if i % 11 else None) for i in range(300)]
    sites = {line: len({site for _, text, site in rows if site and line in text.split("\n")}) for line in lines}
    expected = Counter((i, "\n".join(line for line in text.split("\n") if sites.get(line, 0) < 10), site) for i, text, site in rows)
    assert min(sites.values()) < 10 < max(sites.values())
    found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert Counter(map(tuple, found.collect())) == expected


def test_repeats_among_many_rows_without_an_id(spark):
    rows = [(None, prose(i % 1500, 30)) for i in range(3000)]
    began = time.monotonic()
    found = substring_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(r.n_removed for r in found.collect()) == Counter({0: 3000})
    assert time.monotonic() - began < 60


def test_equal_ids_share_a_shard_whatever_their_type(spark):
    ids = spark.range(500)
    wide = {r.id: r.shard for r in sharding.assign_shards(ids, "id").collect()}
    assert wide == {r.id: r.shard for r in sharding.assign_shards(ids.selectExpr("int(id) as id", "'x' as _slot"), "id").collect()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)}


def test_url_rules_and_words(spark):
    urls = ["http://a.org", "https://a.org/x", "http://EXAMPLE.org/es/1?q", "http://www.example.org/en/15", "x://b.com/fr/", "x://b.com/de/#a",
            "nothing", None, "http://cheapcasino.net/win", *["http://thegarden.net/rose"] * 9]
    html = "<title>The garden cheap cheap the</title>"
    pages = spark.createDataFrame([(i, url, html, "x") for i, url in enumerate(urls)], "page_id int, url string, html string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found[0][:3] == ("a.org", "", None) and found[1] == ("a.org", "/x", "org/", "allow")
    assert found[2] == ("example.org", "/es/1", "example.org/es/", "block")
    assert found[3][2:] == ("example.org/en/1", "block") and found[4][2:] == ("com/fr/", "allow") and found[5][2:] == ("com/de/", "block")
    assert found[6] == found[7] == ("", "", None, "allow")
    assert found[8][3] == "block" and found[9][3] == "allow"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_words_in_a_host_name():
    assert url_filter.split_words("thegarden", {"the": 50, "garden": 5, "gar": 5}, 1000) == ["the", "garden"]


def test_joined_host_names_are_split_alike_whatever_the_size(spark):
    hosts = spark.createDataFrame([("onlinecasino.com",), ("quickloans.net",), ("thegarden.org",)], "host string")
    for times in (1, 10, 1000):
        words = spark.createDataFrame([(word, n * times) for word, n in (("the", 20000), ("garden", 30), ("com", 1), ("other", 3000))], "word string, n long")
        assert dict(url_filter.segment_hosts(hosts, words).collect()) == {
            "onlinecasino.com": ["online", "casino", "com"], "quickloans.net": ["quick", "loans", "net"], "thegarden.org": ["the", "garden", "org"]}


def test_quality_scores_learn_from_labels(spark, docs, no_docs):
    texts = [(i, prose(i, 80) if i % 2 else prose(i, 80).replace(" ", "$$ "), None, None, None, None) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(3, 1), (None, 1), (5, None)], "doc_id bigint, quality int")
    found = quality_classifier.score_quality(spark.createDataFrame(texts, DOCUMENTS), labels).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)
    assert all(r.predicted == r.doc_id % 2 for r in found)
    assert {r.score for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_classifier.score_quality(no_docs, labels).count() == 0


def test_quality_rule_statistics(docs, rows, no_docs):
    found = Counter(tuple(row)[:7] for row in quality_rules.judge_documents(docs).collect())
    expected = Counter()
    for doc_id, text, *_ in rows:
        text = text or ""
        words, lines = text.split(), [line for line in text.split("\n") if line.split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        expected[doc_id, len(words), len("".join(words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
                 len(repeated), len(words) < 50 or 2 * len(repeated) > len(words)] += 1
    assert found == expected
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and {4, 5, 6, 7, 8, 9} == {r.doc_id for r in kept.where("doc_id is not null").collect()}
    assert quality_rules.judge_documents(no_docs).count() == 0


def rejected_texts():
    """For each rule a made-up text that it rejects and the base limits don't."""
    rng = random.Random(5)
    return {
        "symbol_heavy": prose(30, 60) + " # # $$$ &&& %%%", "shouting": prose(31, 60).upper(), "exclaiming": prose(32, 60).replace(" ", "! ", 20),
        "odd_word_length": " ".join(prose(40 + i, 9).replace(" ", "") for i in range(60)),
        "mostly_repeated_lines": prose(33, 60) + "\n" + "\n".join(["again and again", "once more"] * 6),
        # Forty words in an order that seldom repeats three of them.
        "few_distinct_words": " ".join(rng.choice([f"word{i}" for i in range(40)]) for _ in range(1500))}


def test_each_quality_rule_rejects_a_text():
    texts = rejected_texts()
    assert texts.keys() == quality_rules.RULES.keys()
    for name, text in texts.items():
        text = text.encode()
        rejecting = [rule for rule, rejects in quality_rules.RULES.items() if rejects(text, text.split())]
        assert name in rejecting
        for order in (list(quality_rules.RULES.values()), list(quality_rules.RULES.values())[::-1]):
            *_, failed, kept = quality_rules.judge_text(text, order)
            assert not failed and not kept
    good = prose(34, 80).encode()
    assert quality_rules.judge_text(good, list(quality_rules.RULES.values()))[-1]


def test_cascade_runs_cheap_and_strict_rules_first(spark):
    names = list(quality_rules.RULES)
    measured = {names[0]: (1.0, 5), names[1]: (0.1, 5), names[2]: (1.0, 20), names[3]: (0.001, 0)}
    assert quality_rules.by_gain(measured)[:3] == [names[1], names[2], names[0]]
    # Texts that fail the base limits say nothing about the rules behind them.
    short = [(i, "A !!! ###") for i in range(50)] + [(100 + i, prose(i, 60).upper()) for i in range(20)]
    assert quality_rules.cascade_order(spark.createDataFrame(short, "doc_id bigint, text string"))[0] == "shouting"


def test_shards_are_even_and_stable(docs, tmp_path):
    names = tuple(f"s{i}" for i in range(10))
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 300
    sharding.write_shards(docs, str(tmp_path / "out"), shards=names)
    assert docs.sparkSession.read.parquet(str(tmp_path / "out")).count() == docs.count()


def test_benchmark_items_survive_replaced_words(spark, docs):
    item = prose(40, 30).split()
    changed = item.copy()
    changed[4], changed[15], changed[26] = "x", "y", "z"
    leaks = [(1, f"{prose(41, 50)} {' '.join(item).upper()}! {prose(42, 9)}"), (2, ", ".join(changed)), (3, " ".join(item[:15])), (None, None), (4, "")]
    found = decontamination.find_contamination(spark.createDataFrame(leaks, "doc_id bigint, text string"),
                                               spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id int, text string"), block_rows=9)
    assert {(r.doc_id, r.item_id, r.start, r.matching_words) for r in found.collect()} == {(1, 7, 50, 30), (2, 7, 0, 27), (3, 7, 0, 15)}
    benchmark = docs.where("doc_id = 7").selectExpr("doc_id as item_id", "text")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 4, 5, 6, 10, 11}


def test_quotes_of_benchmark_items_and_inserted_words_are_found(spark):
    item, short = prose(43, 59).split(), prose(44, 15).split()
    texts = [item[:45], item[20:33], [*item[:30], "new", *item[30:]], item[:29] + item[30:], [*short[:7], "new", *short[7:]],
             [*short[:7], "two", "new", *short[7:]], item[:9], item[:4] + short[:4] + item[8:12]]
    docs = [(i, " ".join([prose(50 + i, 20), *words, prose(70 + i, 20)])) for i, words in enumerate(texts)]
    found = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                               spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id int, text string"))
    assert {(r.doc_id, r.item_id, r.matching_words) for r in found.collect()} == {
        (0, 1, 45), (1, 1, 13), (2, 1, 59), (3, 1, 58), (4, 2, 15), (5, 2, 15)}


def test_lines_on_many_sites_go(spark, no_docs):
    rows = [(i, f"{prose(i, 20)}\nshare this page\n{prose(i + 50, 20)}", None, f"site{i}", None, None) for i in range(12)]
    rows += [(20 + i, f"only nine sites\n{prose(i + 90, 20)}", None, f"site{i % 9}", None, None) for i in range(30)]
    rows += [(60 + i, "a copied page", None, f"site{i}", None, None) for i in range(12)] + [(None, None, None, None, None, None)]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found == {r[0]: r[1].replace("\nshare this page", "") if r[1] else None for r in rows}
    assert line_dedup.drop_boilerplate(no_docs).count() == 0


def test_short_pages_lose_shared_lines_and_copied_pages_stay(spark):
    shared = [f"{prose(200 + i, 12)} shared" for i in range(6)]
    article = "\n".join(prose(300 + i, 15) for i in range(5))
    rows = [(i, "\n".join([prose(i, 90), *shared]), None, f"site{i}", None, None) for i in range(40)]
    short = [(100 + i, "\n".join([f"own {i}", shared[i % 6], shared[(i + 1 + i // 6) % 6]]), None, f"site{i}", None, None) for i in range(12)]
    same = [(200 + i, f"{shared[0]}\nown {i}", None, f"site{i}", None, None) for i in range(12)]
    copies = [(300 + i, f"{article}\n{shared[i % 6]}\nseen {i}", None, f"site{i}", None, None) for i in range(12)]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows + short + same + copies, DOCUMENTS)).collect()}
    assert found == ({r[0]: r[1].split("\n")[0] for r in rows} | {r[0]: f"own {r[0] % 100}" for r in short + same} | {r[0]: r[1] for r in copies})


def test_shared_passages_are_equal_and_complete(docs, rows, no_docs):
    texts = [(row[0], words_of(row[1])) for row in rows]
    passages = lambda doc_id, start, length: {tuple(words[start:start + length]) for i, words in texts if i == doc_id}
    found = suffix_dedup.shared_passages(docs).collect()
    assert all(passages(r.doc_id, r.start, r.length) & passages(r.other_id, r.other_start, r.length) for r in found)
    assert {r.doc_id for r in found} == {5, 6, 8, 9, 11}
    assert max(r.length for r in found if r.doc_id == 6) == 3000
    assert suffix_dedup.shared_passages(no_docs).count() == 0


def test_packed_pieces_hold_every_token_once(docs, rows, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = [(70 + i, text, None, None, None, None) for i, text in enumerate(["a  b", " a", "a ", "x\n y", "x\ny z\n7 it's\n<|endoftext|>\n'll", "a\tb\nc\x1cd \u00a0e", "it's 12,5", "a <|endoftext|> b"])]
    docs = docs.union(docs.sparkSession.createDataFrame(odd, DOCUMENTS)).where("doc_id is not null and doc_id != 9")
    pieces = packing.pack_documents(docs, packing.default_tokenizer()).collect()
    ids = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows + odd}
    for doc_id in {row.doc_id for row in docs.collect()}:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == own[0].doc_tokens == len(ids[doc_id])
        for p in own:
            assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[doc_id][p.start:p.start + p.length]))
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own).bit_count() == 1
    assert packing.pack_documents(no_docs, packing.default_tokenizer()).count() == 0


def test_sequences_hold_the_documents_most_like_their_seed():
    rng = np.random.default_rng(5)
    docs = [np.append(rng.integers(1, 60 if i % 3 else 400, rng.integers(1, 700)), 0).astype(np.uint32) for i in range(80)]
    mean = sum(map(len, docs)) / len(docs)
    listed = Counter(token for ids in docs for token in set(ids.tolist()))

    def bm25(seed, other):
        times = Counter(docs[other].tolist())
        return sum(math.log1p((len(docs) - listed[t] + 0.5) / (listed[t] + 0.5)) * times[t] * 2.2
                   / (times[t] + 1.2 * (0.25 + 0.75 * len(docs[other]) / mean)) for t in set(docs[seed].tolist()) if times[t])

    begun = set()
    sequences = itertools.groupby(packing.pack_shard(list(range(80)), docs, 0), key=lambda piece: piece[5])
    for _, pieces in sequences:
        seed, *others = [piece[0] for piece in pieces]
        begun.add(seed)
        for other in others:
            best = max(bm25(seed, left) for left in range(80) if left not in begun)
            assert bm25(seed, other) == pytest.approx(best, rel=1e-4)
            begun.add(other)
    assert len(begun) == 80


def test_related_documents_share_sequences_wherever_they_are_stored(spark):
    rng = random.Random(4)
    themes = [prose(seed, 60).split() for seed in (11, 12, 13)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(themes[i % 3], k=80))) for i in range(300)], "doc_id int, text string").repartition(7)
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), shard_tokens=20_000).collect()
    themes_of = {}
    for piece in pieces:
        themes_of.setdefault(piece.sequence_id, set()).add(piece.doc_id % 3)
    assert len({piece.doc_id for piece in pieces}) == 300
    assert sum(len(found) == 1 for found in themes_of.values()) >= 0.9 * len(themes_of)


def test_equal_windows_of_a_block_send_one_entry_to_their_group():
    block = windows.Block([5, 3, 9], [0, 0, 0], [prose(8, 30).encode().split()] * 3)
    rows = windows.pack(block, np.flatnonzero(block.left >= 20), 20, 4).to_pylist()
    docs = {own: Counter(windows.unpack(pa.Table.from_pylist([r for r in rows if (r["prefix"] >= 0) == own]))[1].tolist())
            for own in (True, False)}
    assert docs == {True: {3: 11}, False: {3: 11, 5: 11, 9: 11}}


def test_words_of_repeated_windows_go(docs, rows, no_docs):
    seen, expected = {}, Counter()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, zlib.crc32((row[1] or "").encode()))):
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if seen.setdefault(tuple(words[i:i + 20]), (doc_id, text, i)) != (doc_id, text, i):
                gone[i:i + 20] = [True] * 20
        left = b" ".join(w for w, g in zip(words, gone) if not g)
        expected[doc_id, len(words), sum(gone), hashlib.sha256(left).hexdigest()] += 1
    found = substring_dedup.drop_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in found) == expected
    assert substring_dedup.drop_repeats(no_docs).count() == 0
