"""The stages of the corpus pipeline on rows made up for the test: repeated and null
ids, copies, near copies and harmless words that stand for insults."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = tmp_path_factory.mktemp("corpus")
    toxic = [(i, f"{prose(i)} grumble, snarl") for i in range(1000, 1050)]
    clean = [(i, prose(i)) for i in range(200)]
    odd = [(1, prose(1)), (1, prose(1)),  # one row three times
           (2, prose(901)),  # another text under a known id
           (None, prose(902)), (None, prose(902)), (None, prose(903)), (None, f"{prose(904)} grumble, snarl"),
           (300, prose(3).replace(" ", "\n ")), (301, prose(4) + " end"), (302, None), (303, "")]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in toxic + clean + odd]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{at}/documents.parquet")
    labels = [(i, 1) for i, _ in toxic] + [(i, 0) for i, _ in clean]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{at}/labels.parquet")
    return str(at)


def test_each_group_keeps_one_whole_document(spark, folder, workdir_of_module):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        out.write.parquet(f"{workdir_of_module}/{name}")
        docs = spark.read.parquet(f"{workdir_of_module}/{name}")
        texts = [r["text"] or "" for r in docs.collect()]
        assert not any("grumble" in t for t in texts)
        if name == "exact_dedup":
            assert len({" ".join(t.split()) for t in texts}) == len(texts)
    kept = sorted(" ".join(t.split()) for t in texts)
    want = [prose(i) for i in range(200) if i != 4] + [prose(i) for i in (901, 902, 903)] + [""]
    assert [t for t in kept if not t.startswith(prose(4))] == sorted(want)
    assert len(kept) == len(want) + 1  # one of the near copies of text 4
    assert all(r["n_chars"] == len(r["text"]) for r in docs.where("text is not null").collect())


def test_run_packs_what_is_left(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.select("sequence_id", "offset").distinct().count() == out.count() >= 203


@pytest.fixture(scope="module")
def workdir_of_module(tmp_path_factory):
    return tmp_path_factory.mktemp("stages")
