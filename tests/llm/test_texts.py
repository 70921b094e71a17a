"""Operators on texts against plain statements of their results, on rows that the tests make up."""

from __future__ import annotations

import random
import re
import zlib
from array import array
from collections import Counter

import pytest

import corpus_pipeline
from tidewater.llm import chunk_reuse, language, license_scan, mixing, quality, token_files
from tidewater.llm.license_scan import Template
from tidewater.llm.shared import linked_groups, new_folder
from tidewater.llm.token_coder import tokenizer_path

SCHEMA = "doc_id long, text string, source string, n_tokens string"
COMMON = "the of and a to in is it was for on with as at by from this that which be or are".split()


def invented(seed: int, words: int) -> str:
    """Made-up prose: common words between random ones."""
    r = random.Random(seed)
    return " ".join(r.choice(COMMON) if r.random() < 0.5 else "".join(r.choices("aeioustrnlmdk", k=r.randint(2, 8)))
                    for _ in range(words))


def odd_texts() -> list[str | None]:
    base = invented(1, 300)
    changed = base.split(" ")
    changed[40] = "other"
    return [None, "", " ", "\n\t ", "One", "one", "Two words", base, base, " ".join(changed), base + " and more words",
            base.upper(), "Été à la plage, ÎLE d'or! don't 12345 ...!!", "a\x0bb\x1cc\u00a0d\u3000e <|endoftext|> f",
            "<|endoftext|>", "\u0301x e\u0301 \U0001f600\x00z", "x" * 5000, invented(2, 40_000), invented(3, 12) * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, ["a", "b", None][i % 3], "clash") for i, x in enumerate(odd_texts())]
    return spark.createDataFrame(rows + [rows[7]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return lambda text: array("I", found.encode(text or "", add_special_tokens=False).ids), found


def test_encoding_and_decoding_equal_the_tokenizer(docs, empty, tokenizer):
    encode, whole = tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    encoded = chunk_reuse.encode_texts(docs, path)
    assert encoded.columns == ["doc_id", "text", "source", "n_tokens", "ids"]
    decoded = chunk_reuse.decode_ids(encoded, path).collect()
    assert len(decoded) == len(odd_texts()) + 1
    for row in encoded.collect():
        assert bytes(row.ids) == encode(row.text).tobytes() and row.n_tokens == len(row.ids) // 4
    for row in decoded:
        assert row.decoded == whole.decode(list(encode(row.text)), skip_special_tokens=False)
    assert chunk_reuse.decode_ids(chunk_reuse.encode_texts(empty, path), path).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_return_what_was_written(spark, docs, empty, tokenizer, bits, monkeypatch):
    encode, _ = tokenizer
    folder = new_folder(spark, "tokens")
    monkeypatch.setattr(token_files, "BYTES_PER_FILE", 50_000)  # so that several files are needed
    token_files.write_token_files(docs, folder, tokenizer_path("word_bpe_49k.json"), end_id=2, bits=bits)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda x: x.start)
    texts = odd_texts()
    assert [x.doc_id for x in rows] == sorted([*range(len(texts)), 7])
    at = 0
    for row in rows:
        ids = encode(texts[row.doc_id]).tobytes() + b"\x02\0\0\0"
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (at, len(ids) // 4, zlib.crc32(ids))
        at += row.n_tokens
    none = new_folder(spark, "tokens")
    token_files.write_token_files(empty, none, tokenizer_path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, none).count() == 0


def words_of(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_groups(texts: dict, words: int, percent: int) -> dict:
    sets, head = {}, {}
    for i, text in texts.items():
        own = words_of(text, r"[^\x20\x09-\x0D]+")
        runs = [tuple(own[j:j + words]) for j in range(len(own) - words + 1)]
        sets[i], head[i] = set(runs or ([tuple(own)] if own else [])), i

    def top(i):
        return i if head[i] == i else top(head[i])

    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((top(a), top(b)))
                head[y] = x
    return {i: (len(sets[i]), top(i)) for i in texts}


def test_groups_of_links(spark):
    r = random.Random(3)
    pairs = [(i, i + 1) for i in range(200)] + [(r.randrange(300, 900), r.randrange(300, 900)) for _ in range(250)]
    pairs += [(1000, 1000), (None, 4), (2000, 1999)] + [(5000, 5000 + i) for i in range(300)]
    head = {x: x for p in pairs if None not in p for x in p}

    def top(i):
        while head[i] != i:
            i = head[i]
        return i

    for a, b in pairs:
        if a is not None:
            x, y = sorted((top(a), top(b)))
            head[y] = x
    found = linked_groups(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len(head) and {x.id: x.component for x in found} == {i: top(i) for i in head}


def test_mixing_meets_targets(spark, docs, empty):
    r = random.Random(1)
    rows = [(i, "w " * r.randint(0, 9), ["big"] * 5 + ["mid", "Mid", "é", None]) for i in range(9000)]
    rows = [(i, text, r.choice(names)) for i, text, names in rows]
    planned = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2, 1]).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for x in planned:
        sizes[x.source] += x.size
        taken[x.source] += x.size * x.copies
        target[x.source] = x.target
        assert x.size == len((x.text or "").split()) and 0 <= x.copies <= 3
    weights, free, want = {"Mid": 5, "big": 2, "mid": 1, "é": 5, None: 2}, set(sizes), {}
    while free:
        rest = (sum(sizes.values()) - sum(want.values())) / sum(weights[s] for s in free)
        over = {s for s in free if rest * weights[s] > 3 * sizes[s]}
        want |= {s: 3 * sizes[s] if s in over else rest * weights[s] for s in over or free}
        free -= over or free
    assert target == pytest.approx(want)
    assert all(abs(taken[s] / want[s] - 1) < 0.1 for s in want)
    mixed = mixing.mix(docs, [5, 2, 1])
    assert mixed.columns == docs.columns
    copies = {x.doc_id: x.copies for x in mixing.plan_mix(docs, [5, 2, 1]).collect()}
    counts = Counter(x.doc_id for x in mixed.collect())
    assert all(counts[i] == copies[i] * (2 if i == 7 else 1) for i in copies)
    assert mixing.mix(empty, [1.0]).count() == 0


def test_licenses_equal_plain_search(docs, empty, spark):
    # Made-up texts around licence phrases.
    texts = [*odd_texts(), "CC BY cc by, cc-by!", "general public", "x All rights  reserved. all rights reserved",
             "é General Public License", "cc byé", "cc", "released now under the MIT license", "Released under the MIT License."]
    templates = [Template("cc-by", "cc by", True), Template("gpl", "general public license", True),
                 Template("reserved", "all rights reserved", True), Template("mit", "released under the mit license")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x for x in license_scan.scan_licenses(rows, templates).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        places = [(p, t.label) for t in templates[:3] for p in range(len(words))
                  if words[p:p + len(t.text.split())] == t.text.split()]
        starts = [p for p, _ in places]
        x = found[i]
        assert (x.n_words, x.n_base, x.first_word, x.last_word, x.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({name for _, name in places})))
        assert set(x.base_labels.split(",")) - {""} <= set(x.labels.split(",")) and 0 <= x.score <= 1
    assert found[len(texts) - 1].labels == "mit" and found[len(texts) - 1].score == 1
    assert found[0].score == 0 and found[0].labels == ""
    assert license_scan.scan_licenses(docs, templates).count() == len(odd_texts()) + 1
    assert license_scan.scan_licenses(empty, templates).count() == 0


def test_quality_tells_held_out_texts(spark, empty):
    r = random.Random(9)

    def made(i: int) -> tuple:
        grade, text = i % 3, invented(i, r.randint(30, 80))
        if grade == 0:
            text = " ".join(x + "%%%" for x in text.split(" "))
        if grade == 1:  # a made-up insult marks toxic text
            text = text.replace(" ", " blorgface ", 2)
        return i, text, grade

    rows = [made(i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep int")
    model = quality.train(docs.where("doc_id < 600"), docs.selectExpr("doc_id", "keep grade"), 3)
    judged = quality.grade_texts(docs.where("doc_id >= 600"), model, wanted=2).collect()
    assert sum(x.keep == (x.doc_id % 3 == 2) for x in judged) >= 0.95 * len(judged)
    assert all(0 <= x.tail <= 1 and 0 <= x.expected_grade <= 2 for x in judged)
    odd = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    found = {x.doc_id: x for x in quality.grade_texts(odd, model, wanted=2).collect()}
    assert len(found) == len(odd_texts()) and not found[0].keep and found[1].tail == 0
    unknown = quality.train(empty, docs.selectExpr("doc_id", "keep grade"), 3)
    assert quality.grade_texts(odd, unknown, wanted=2).count() == len(odd_texts())


def test_quality_tells_rare_forms_in_a_small_language(spark):
    r = random.Random(10)

    def made(i: int) -> tuple:
        small, toxic = i % 10 == 0, i % 4 == 0
        words = invented(i, r.randint(40, 80)).split(" ")
        if small:
            words = ["".join(r.choices("öäüßgwz", k=4)) for _ in words]
        if toxic:  # made-up insults: one word in the large language, many rare forms of one in the small
            for at in r.sample(range(len(words)), 4 if small else 1):
                words[at] = "grumbol" + "".join(r.choices("öäüßgwz", k=3)) if small else "blorgface"
        return i, " ".join(words), 1 if toxic else 2, small

    docs = spark.createDataFrame([made(i) for i in range(3000)], "doc_id long, text string, grade int, small boolean")
    model = quality.train(docs.where("doc_id < 2000"), docs.select("doc_id", "grade"), 3)
    judged = quality.grade_texts(docs.where("doc_id >= 2000"), model, wanted=2).collect()
    for small in (False, True):
        for grade in (1, 2):
            kept = [x.keep for x in judged if (x.small, x.grade) == (small, grade)]
            assert sum(k == (grade == 2) for k in kept) >= 0.9 * len(kept) > 0


def test_language_tells_held_out_texts(spark, empty):
    letters = {"aa": "aeioustrn", "bb": "uyzkwgöäß", "cc": "éèmpcvlqa"}
    r = random.Random(4)
    rows = [(i, " ".join("".join(r.choices(letters[x], k=5)) for _ in range(r.randint(3, 40))), x)
            for i in range(900) for x in [r.choice(list(letters))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 600"))
    told = language.tell_languages(docs.where("doc_id >= 600"), model).collect()
    assert sum(x.lang_pred == x.lang for x in told) >= 0.97 * len(told)
    assert sum(x.accepted for x in told) >= 0.97 * len(told)
    odd = spark.createDataFrame([(i, x, 1) for i, x in enumerate([*odd_texts(), "123 !?", "ж"])],
                                "doc_id long, text string, score int")
    for x in language.tell_languages(odd, model).collect():
        assert (x.lang_pred == "und") == (not any(map(str.isalpha, x.text or ""))) and 0 <= x.score <= 1
    none = spark.createDataFrame([(1, "ab", "aa")], "doc_id long, text string, lang string")  # too short to learn from
    for nothing in (empty.selectExpr("doc_id", "text", "source lang"), none):
        unknowing = language.train(nothing)
        assert {(x.lang_pred, x.accepted) for x in language.tell_languages(odd, unknowing).collect()} == {("und", False)}


def test_documents_stay_where_none_names_its_language(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 !?", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {x.doc_id for x in corpus_pipeline.language_stage(spark, docs, "").collect()} == {1, 2}


def test_stages_keep_columns_that_are_named_like_their_own(spark, tmp_path):
    rows = [(i, invented(i, 30), "en", "a", i, -i, "x", 0.5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, copies int, keep string, score double")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    given = {tuple(x) for x in docs.collect()}
    for stage in (corpus_pipeline.quality_stage, corpus_pipeline.language_stage, corpus_pipeline.near_duplicate_stage,
                  corpus_pipeline.mixing_stage):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {tuple(x) for x in kept.collect()} == given  # no labels: nothing against any


def test_notices_need_their_own_words_and_version(spark):
    grant = "permission is hereby granted free of charge to any person"
    gpl = Template("gpl-3", "licensed under the gnu general public license version 3", needs="license version 3")
    texts = ["free of charge " * 8, grant, grant.replace("hereby", "now"), gpl.text, gpl.text.replace("3", "2"),
             gpl.text.replace("gnu ", ""), gpl.text.replace("version", "v")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(rows, [Template("grant", grant), gpl]).orderBy("doc_id").collect()
    assert [x.labels for x in found] == ["", "grant", "grant", "gpl-3", "", "gpl-3", ""]
    with pytest.raises(ValueError):
        license_scan.scan_licenses(rows, [Template("x", "one two three", needs="one three")])


def test_small_sources_come_near_their_targets(spark):
    r = random.Random(12)
    rows = [(i, invented(i, r.choice([20, 50, 2000])), f"s{i % 9}") for i in range(360)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2, 1]).collect()
    taken = Counter()
    for x in plan:
        taken[x.source] += x.size * x.copies
    assert all(abs(taken[x.source] / x.target - 1) < 0.05 for x in plan)
