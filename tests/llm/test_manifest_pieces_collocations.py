"""Dataset manifest, SentencePiece coding and collocations against brute force and the library, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from transitflow.llm import collocations, dataset_manifest, queries
from transitflow.llm.sentence_pieces import PieceCoder

DOCUMENT = "doc_id long, source string, lang string, n_chars int, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Null and empty texts, odd white space, characters of several bytes, a long word, control strings as text.
ODD = [None, "", " ", "\n\t", "  two  spaces ", "Ünï ▁ cödé 日本語 ​ é", "x" * 3000, "</s><s><unk> [INST]\x00", "A.b,C;d a  b\ta b"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(6)
    # Languages with 1, 8, 9, 65 and more than 512 leaves, so that trees have one to four levels.
    langs = [None] * 9 + ["de"] * 600 + ["en"] * 65 + ["fr"] * 8 + ["é"]
    texts = ODD + [" ".join(rng.choice(["Ab", "cd", "E,", "fg", "h."]) for _ in range(rng.randint(1, 30))) for _ in range(len(langs) - len(ODD))]
    ids = rng.sample(range(10_000), len(langs))
    return [(i, rng.choice("ab"), lang, None if text is None else len(text), text) for i, lang, text in zip(ids, langs, texts)]


@pytest.fixture(scope="module")
def data_dir(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    extra = spark.createDataFrame(documents, DOCUMENT).withColumns({"row": F.lit(1), "digest": F.lit("x"), "words": F.lit(2)})
    extra.repartition(5).write.parquet(folder + "/documents.parquet")
    return folder


def test_every_proof_leads_to_the_root_unless_the_text_changed(spark, documents, data_dir):
    groups = defaultdict(list)
    for row in sorted(documents, key=lambda r: r[0]):
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf_of(*row) for row in groups[lang]]) for lang in order}
    top = tree([trees[lang][-1][0] for lang in order])
    expected = {}
    for at, lang in enumerate(order):
        for place, row in enumerate(groups[lang]):
            altered = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None
            node, siblings = leaf_of(*row[:4], row[4].translate(LOWER) if altered else row[4]), []
            for levels, i in ((trees[lang], place), (top, at)):
                for level in levels[:-1]:
                    run = level[i - i % 8 : i - i % 8 + 8]
                    siblings += run[: i % 8] + run[i % 8 + 1 :]
                    node, i = digest(*run[: i % 8], node, *run[i % 8 + 1 :]), i // 8
            expected[row[0]] = (leaf_of(*row), trees[lang][-1][0], top[-1][0], digest(*siblings), node, node == top[-1][0])
    found = {r[0]: tuple(r[1:]) for r in queries.prove_documents(spark, data_dir).collect()}
    assert found == expected and {e[-1] for e in expected.values()} == {True, False}


def test_manifest_of_repeated_rows_and_of_none(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (1, "b", "z")], "id long, lang string, digest string")
    manifest = dataset_manifest.write_manifest(rows, str(tmp_path / "m"), "id", "lang", "digest", keep=["digest"])
    assert dataset_manifest.open_manifest(spark, str(tmp_path / "m")) == manifest
    proofs = dataset_manifest.membership_proofs(spark, manifest).withColumn("folded", dataset_manifest.folded_root(F.col("leaf"), F.col("steps"))).collect()
    root = digest(digest("y", "x", "x"), "z")
    assert len(proofs) == 4 and {(r.root, r.folded) for r in proofs} == {(root, root)}
    empty = dataset_manifest.write_manifest(rows.limit(0), str(tmp_path / "none"), "id", "lang", "digest")
    assert empty.root is None and dataset_manifest.membership_proofs(spark, empty).count() == 0


@pytest.fixture(scope="module")
def coder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceCoder(file.read())


def test_agenda_segments_like_the_library(coder):
    """The agenda alone, without the check that ``encode`` adds."""
    rng = random.Random(9)
    letters = "aeinrst" * 3 + "bcdfghklmopuvwyzABCX0123456789.,-'\"()é日ß\n\t▁"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 25))) for _ in range(4000)] + ["a" * 5000, "abcab" * 2000]
    for word in words:
        normal = coder.processor.normalize(word)
        assert coder.word_ids(normal) == coder.processor.encode(word), word


def test_short_and_long_words_share_one_order_of_merges(coder):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeinrstlo▁é日") for _ in range(n)) for n in range(1, 160) for _ in range(5)]
    words += [letter * n for letter in "ae." for n in (2, 99, 100, 101)] + ["ab" * 50, "ab" * 51]
    coder.processor
    for word in words:
        assert coder._segment_listed(word) == coder._segment_heaped(word) == coder.segment(word), word


def test_documents_are_coded_like_the_library(spark, coder, documents, data_dir):
    found = {r.doc_id: tuple(r[1:]) for r in queries.code_documents(spark, data_dir).collect()}
    for doc_id, *_, text in documents:
        ids = coder.processor.encode(text or "", add_eos=True)
        assert found.pop(doc_id) == (len(ids), digest(" ".join(map(str, ids))), digest(coder.processor.decode(ids)))
    assert not found


def brute_force_collocations(documents, least, top):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for _, _, lang, _, text in documents:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        rows = []
        for p in phrases.keys() - inner:
            score, k = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(2, 2000), (5, 7)])
def test_collocations_match_brute_force(spark, documents, data_dir, least, top):
    found = collocations.find_collocations(spark.read.parquet(data_dir + "/documents.parquet"), least=least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force_collocations(documents, least, top)
    assert collocations.find_collocations(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_association_is_exact_past_64_bits(spark):
    rng = random.Random(2)
    rows = [tuple(rng.randint(10**9, 10**11) for _ in range(4)) for _ in range(200)] + [(7, 3, 7, 3), (10**11, 10**12, 10**11, 10**11)]
    df = spark.createDataFrame(rows, "a long, n long, l long, r long")
    found = df.select("*", collocations.association(*map(F.col, "anlr")).alias("score"))
    assert all(r.score == 1000 * r.a * r.n // (r.l * r.r) for r in found.collect())
