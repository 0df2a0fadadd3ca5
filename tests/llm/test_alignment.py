"""Token alignment against pairs found by comparing every token with every other."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from rillflow.llm import alignment

TEXTS = ["the river and the old house", "Überall  Grüße\n\nan\tdich …", "日本語のテキスト 🙂🙂", "<|endoftext|> is text, </s> too", "x", " ", "a\x00b\r\n",
         "already has ▁ in it", None, "", "1234567 !!??--", "a" * 3000, "the river and the old house"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(TEXTS[:-1]), (None, TEXTS[-1])], "doc_id bigint, text string")


def spans(ids, tokens):
    """(id, first byte, end) of each token."""
    found, at = [], 0
    for number in ids:
        found.append((number, at, at + len(tokens[number])))
        at += len(tokens[number])
    return found


def plain(folder, text):
    """(A spans, B spans, ends that both have); none where B doesn't keep the bytes."""
    pair = alignment.tokenizer_pair(folder)
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    if not text:
        return [], [], []
    a = spans(library.encode(" " + text, add_special_tokens=False).ids, pair.bytes[0])
    b = spans(pair.b.encode(text), pair.bytes[1])
    if b"".join(pair.bytes[1][number] for number, *_ in b) != (" " + text).encode():
        return [], [], []
    return a, b, sorted({end for *_, end in a} & {end for *_, end in b})


def test_links_equal_a_comparison_of_all_tokens(spark, docs, folder):
    found = defaultdict(set)
    for r in alignment.token_links(docs, folder).collect():
        found[r.doc_id, r.kind].add((r.a_place, r.b_place, r.a_id, r.b_id, r.shared_bytes, r.end_together))
    for doc_id, text in enumerate(TEXTS[:-1]):
        if text and len(text) > 1000:
            continue
        a, b, cuts = plain(folder, text)
        group = lambda end: sum(cut < end for cut in cuts)
        pairs = [(i, j, x, y) for i, x in enumerate(a) for j, y in enumerate(b)]
        shared = lambda x, y: min(x[2], y[2]) - max(x[1], y[1])
        assert found[doc_id, "overlap"] == {(i, j, x[0], y[0], shared(x, y), x[2] == y[2]) for i, j, x, y in pairs if shared(x, y) > 0}
        assert found[doc_id, "group"] == {(i, j, x[0], y[0], None, x[2] == y[2]) for i, j, x, y in pairs if group(x[2]) == group(y[2])}


def test_document_figures_equal_plain_counts(spark, docs, folder):
    aligned = alignment.align_documents(docs, folder)
    found = {r.doc_id: r for r in alignment.with_corpus_counts(aligned, 32000).collect()}
    known = {doc_id: plain(folder, text) for doc_id, text in [*enumerate(TEXTS[:-1]), (None, TEXTS[-1])]}
    links = {doc_id: [(x[0], y[0]) for x in a for y in b if x[2] == y[2]] for doc_id, (a, b, _) in known.items()}
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    highest = defaultdict(int)
    for (_, b_id), count in counts.items():
        highest[b_id] = max(highest[b_id], count)
    assert found.keys() == known.keys()
    for doc_id, (a, b, cuts) in known.items():
        parts, begin = [], 0
        for cut in cuts:
            parts.append("|".join(",".join(str(n) for n, _, end in side if begin < end <= cut) for side in (a, b)))
            begin = cut
        text, pairs = ";".join(parts), links[doc_id]
        assert tuple(found[doc_id]) == (doc_id, len(a), len(b), len(cuts), len(pairs), hashlib.sha256(text.encode()).hexdigest() if text else "",
                                        sum(counts[pair] == highest[pair[1]] for pair in pairs), sum(counts[pair] for pair in pairs))


def test_no_documents(spark, docs, folder):
    assert alignment.with_corpus_counts(alignment.align_documents(docs.limit(0), folder), 32000).count() == 0
    assert alignment.token_links(docs.limit(0), folder).count() == 0
