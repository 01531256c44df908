"""The corpus pipeline from landed tables to the mix, on texts made up for the test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    text = lambda n: " ".join(f"{rng.randrange(5000):x}q" for _ in range(n))
    texts = {i: text(150) for i in range(60)}
    passage, item = text(60), text(30)
    texts[60] = texts[0] + " more"
    texts[61], texts[62] = f"{text(80)} {passage} {text(80)}", f"{text(80)} {passage} {text(80)}"
    texts[63] = f"{text(90)} {item} {text(90)}"
    rude = {i: f"{text(60)} zzrude {text(60)} zzrude" for i in range(64, 94)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    # With one source, the mix takes every document once.
    documents = [(i, t, "a") for i, t in (texts | rude).items()] + [(94, None, None), (95, "", "a")]
    for name, rows, schema in (
        ("documents", documents, "doc_id long, text string, source string"),
        ("labels", [(i, int(i in rude)) for i in range(94) if i not in (64, 65)], "doc_id long, toxic int"),
        ("benchmark", [(1, item)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, texts, passage


def test_each_stage_takes_effect_and_clean_documents_stay(spark, corpus):
    folder, texts, passage = corpus
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == set(range(60)) | {61, 62}
    assert all(rows[i].text == texts[i] for i in range(60))
    assert passage in rows[61].text and passage[1:-1] not in rows[62].text
    assert all(r.taken == sum(read.stop - read.start for read in r.reads) for r in rows.values())
