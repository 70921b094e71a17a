"""Search, proofs and packing against plain statements of their results, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import re
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_texts import SCHEMA, invented, odd_texts
from tidewater.llm import lexical_search, packing
from tidewater.llm.dataset_proofs import prove_rows
from tidewater.llm.packing import pack_texts, sequence_lengths
from tidewater.llm.token_coder import tokenizer_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def small(text: str | None) -> str:
    """A-Z as a-z, other letters as they are."""
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, ["a", "b", None][i % 3], "clash") for i, x in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "one more text", None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ranked(docs: list, items: dict, k: int = 10) -> dict:
    """For each item its best (document, score), worked out from the counts of all terms."""
    counts = [(x.doc_id, Counter(TERM.findall(small(x.text)))) for x in docs]
    n = sum(1 for _, x in counts if x)
    total = sum(sum(x.values()) for _, x in counts)
    held = Counter(term for _, x in counts for term in x)
    out = {}
    for item, text in items.items():
        scores = []
        for doc, own in counts:
            if own and doc is not None:
                norm = 100 - 90 + 90 * own.total() * n // total
                score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                            * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * norm)) for t in set(TERM.findall(small(text))))
                scores.append((-score, doc))
        out[item] = [(doc, -score) for score, doc in sorted(scores)[:k] if score < 0]
    return out


@pytest.mark.parametrize("item_bytes", [lexical_search.ITEM_BYTES, 100])
def test_search_equals_scores_from_all_counts(spark, docs, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)  # in the second run in several groups
    items = {1: invented(1, 40), 2: "one ONE One words!", 3: "être ÎLE d or", 4: "nowhere-to-be-found", 5: None, 6: "...",
             7: "x" * 5000, None: "text and more"}
    asked = spark.createDataFrame([*items.items(), (2, "two")], "item_id long, text string")
    found = defaultdict(list)
    for row in lexical_search.best_documents(docs, asked).orderBy("item_id", "rank").collect():
        found[row.item_id].append((row.doc_id, row.score))
        assert row["rank"] == len(found[row.item_id])
    expected = ranked(docs.collect(), items | {2: items[2] + " two"})
    assert found == {k: v for k, v in expected.items() if v}


def test_search_without_documents_or_items(spark, docs, empty):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.best_documents(empty, items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def hash_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``leaves``, and for each one the hashes before and after its way upwards."""
    ways, nodes = [[] for _ in leaves], [(x, [i]) for i, x in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for leaf in below:
                    ways[leaf].append(("".join(x for x, _ in run[:place]), "".join(x for x, _ in run[place + 1:])))
        nodes = [(sha("".join(x for x, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], ways


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "b": 65, "é": 1, "z": 8}, {"a": 4500, "b": 513, None: 512}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 10_007, f"Text {i}" if i % 11 else None, lang) for lang, n in sizes.items() for i in range(n)]
    rows = [(i + 20_000 * place, text, lang) for place, (i, text, lang) in enumerate(rows)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    found = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {x.doc_id: x for x in prove_rows(table, found, ("doc_id", "text", "lang")).collect()}
    assert len(got) == len(rows)

    def leaf(doc_id, text, lang):
        return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, text, lang)))

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda x: x[0]):
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: hash_tree([leaf(*row) for row in groups[x]]) for x in names}
    root, tops = hash_tree([trees[x][0] for x in names])
    for name, top in zip(names, tops):
        for row, way in zip(groups[name], trees[name][1]):
            folded = leaf(row[0], row[1].lower() if row[1] and row[0] % 3 == 0 else row[1], name)
            for before, after in way + top:
                folded = sha(before + folded + after)
            x = got[row[0]]
            assert (x.leaf, x.subroot, x.root, x.folded_root) == (leaf(*row), trees[name][0], root, folded)
            assert x.proof_sha256 == sha("".join(a + b for a, b in way + top))
            assert x.verified == (row[1] is None or row[0] % 3 != 0)


def test_proofs_of_repeated_rows_and_of_none(docs, empty):
    columns = ("doc_id", "text")
    found = prove_rows(docs, columns=columns, group="source").collect()
    assert len(found) == docs.count() and all(x.verified for x in found)
    assert len({x.root for x in found}) == 1
    nothing = prove_rows(empty, columns=columns, group="source")
    assert nothing.count() == 0 and nothing.columns == prove_rows(docs, columns=columns, group="source").columns


def test_packing_holds_each_token_once_without_padding(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    pieces = pack_texts(docs, path, 0, window=256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for x in pieces:
        texts[x.doc_id].append(x)
        sequences[x.sequence_id].append(x)
        assert len(x.ids) == 4 * x.length
    for row in docs.where("doc_id is null or doc_id <> 7").collect():
        own = sorted(texts[row.doc_id], key=lambda x: x.start)
        ids = array("I", b"".join(x.ids for x in own)).tolist()
        assert ids == [*whole.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert [x.start for x in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert {x.doc_tokens for x in own} == {len(ids)}
    assert sum(x.length for x in texts[7]) == 2 * texts[7][0].doc_tokens  # the repeated row
    for own in sequences.values():
        own.sort(key=lambda x: x.offset)
        assert [x.offset for x in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
    lengths = Counter(sum(x.length for x in own) for own in sequences.values())
    assert lengths == Counter(sequence_lengths(sum(x.length for x in pieces), 256))
    assert pack_texts(empty, path, 0).count() == 0


def test_packing_puts_related_texts_together(spark):
    topics = [invented(seed, 60).split(" ") for seed in range(20)]  # made-up words, different ones in each topic
    rows = [(i, " ".join(topics[i % 20][j % 60] for j in range(i, i + 40))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = pack_texts(table, tokenizer_path("byte_bpe_50k.json"), 0).groupBy("sequence_id").agg(
        F.collect_set(F.col("doc_id") % 20).alias("topics"), F.count("*").alias("n")).where("n > 4").collect()
    assert sum(len(x.topics) for x in found) < 3 * len(found)  # about one topic in a window of several texts


@pytest.mark.parametrize("share", [1, packing.COMMON_SHARE, 10 ** 6])
def test_packing_ranks_all_unused_texts(monkeypatch, share):
    monkeypatch.setattr(packing, "COMMON_SHARE", share)  # no common tokens, some, all
    draw = np.random.default_rng(3)
    texts = [np.append(draw.zipf(1.3, n) % 300 + 1, 0) for n in draw.integers(0, 60, 500)]
    texts[499] = np.append(texts[0][::-1][1:], 0)  # the nearest text comes last
    sizes = np.array([len(x) for x in texts])
    index = packing.TokenIndex(np.concatenate(texts).astype(np.uint32), sizes)
    held = Counter(t for x in texts for t in set(x.tolist()))

    def score(a: int, b: int) -> float:
        own = Counter(texts[b].tolist())
        return sum(math.log1p((500 - held[t] + 0.5) / (held[t] + 0.5)) * 2.2 * own[t]
                   / (own[t] + 1.2 * (0.25 + 0.75 * sizes[b] / sizes.mean())) for t in own.keys() & set(texts[a].tolist()))

    for unused in (np.arange(500) > 3, np.arange(500) % 3 == 1):
        for a, found in zip([0, 1, 2], index.neighbours([0, 1, 2], unused)):
            found = list(found)
            assert sorted(found) == np.flatnonzero(unused).tolist()
            scores = [score(a, b) for b in found]
            assert scores == pytest.approx(sorted(scores, reverse=True), rel=1e-4)
            assert a or not unused[499] or found[0] == 499


def test_byte_level_ids_equal_the_tokenizer():
    from tidewater.llm.byte_coder import byte_coder

    coder = byte_coder(tokenizer_path("byte_bpe_50k.json"))
    for text in [*odd_texts(), " " * 1_500_000 + "end"]:
        assert coder.encode(text or "").tolist() == coder.tokenizer.encode(text or "", add_special_tokens=False).ids
    with pytest.raises(ValueError):
        byte_coder(tokenizer_path("word_bpe_49k.json"))
