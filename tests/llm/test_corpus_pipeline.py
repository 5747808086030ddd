"""Every stage of the corpus pipeline on made-up documents, some without an id and some that share one."""

import random

import corpus_pipeline
import pytest

PARTS = ["tion", "er", "the", "ing", "ou", "st", "an", "re", "le", "de"]


def _prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(PARTS, k=rng.randint(1, 4))) for _ in range(words)) + "."


def _junk(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["BUY NOW!!!", "$$$ free %%%", "click >>> here", "WIN ###"]) for _ in range(60))


PASSAGE = _prose(999, 60)
# The key is invented for this test.
SECRET = "api_key = 'Zk81mQ0xPv93LrTy77Bn'"
ODD = [
    (None, _prose(501)), (None, _prose(502)), (7000, _prose(503)), (7000, _prose(504)),  # no id, and a shared one
    (7001, _prose(505)), (7002, _prose(505)),  # copies
    (7003, _prose(506) + " " + PASSAGE), (7004, _prose(507) + " " + PASSAGE),  # a passage that repeats
    (7005, _prose(508) + " " + SECRET), (7006, _junk(509)),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The rows (doc_id, text) that each stage returns, by its name."""
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, _prose(i) if i % 3 else _junk(i)) for i in range(300)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows + ODD], schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs, found = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, root)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            docs = docs.checkpoint()
            found[name] = [(r.doc_id, r.text) for r in docs.collect()]
        else:
            found[name] = [r.doc_id for r in docs.collect()]
    return found


def test_quality_keeps_prose_whatever_its_id(stages):
    kept = stages["quality classifier"]
    assert {row for row in ODD if row[0] != 7006} <= set(kept) and not any("$$$" in t for _, t in kept)


def test_one_of_each_group_stays(stages):
    kept = stages["near duplicates"]
    ids = [i for i, _ in kept]
    assert 7001 in ids and 7002 not in ids and ids.count(7000) == 2 and ids.count(None) == 2


def test_repeated_passages_go_from_the_later_document(stages):
    kept = dict(stages["repeated passages"])
    assert PASSAGE in kept[7003] and PASSAGE[5:-5] not in kept[7004] and len(kept[7004]) > 200


def test_secrets_are_redacted(stages):
    kept = dict(stages["secrets"])
    assert "Zk81mQ0xPv93LrTy77Bn" not in kept[7005] and kept[7005].startswith(_prose(508)[:100])
    assert len(stages["secrets"]) == len(stages["repeated passages"])


def test_all_that_is_left_is_packed(stages):
    packed = stages["packing"]
    assert set(packed) == {i for i, _ in stages["secrets"]} and len(packed) >= len(stages["secrets"])
