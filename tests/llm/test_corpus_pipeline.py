import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flatledger.llm.tokens import pack_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids


def test_every_stage_takes_effect_and_clean_documents_pass(spark, sample, tmp_path):
    sample_df = spark.read.parquet(f"{sample}/documents.parquet")
    quality_df = sample_df.join(
        spark.read.parquet(f"{sample}/labels.parquet").filter("quality = 1"), "doc_id"
    )
    templates = (
        quality_df.filter("n_chars > 3000 and not text rlike '[0-9]'")
        .select("text")
        .distinct()
        .orderBy("text")
        .take(20)
    )
    texts = [" ".join(reversed(row.text.split())) for row in templates]
    # The low-quality text and the credential are synthetic test data.
    injected = {
        -1: texts[0],
        -2: texts[1].upper().replace(" ", "!! "),
        -3: f"{texts[2]} Besides.",
        -4: texts[2],
        -5: texts[2],
        -6: f"{texts[3]} password = madeupforthetest",
        **{-10 - n: f"{texts[4 + n]}\nSubscribe to our letter" for n in range(8)},
        -20: texts[12] + "\nShort.",
        **{-21 - n: f"{texts[12]}\n{texts[13 + n]}" for n in range(7)},
        **{-40 - n: text for n, text in enumerate(EDGE_CASE_TEXTS)},
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected.items(), (-1, texts[0]), (None, None)]
    ]
    input_df = sample_df.union(
        spark.createDataFrame(rows, sample_df.schema)
    ).selectExpr("*", "0 as score", "false as kept")
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{sample}/labels.parquet")

    chunks = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stages = [
        pq.read_table(tmp_path / "out" / name).to_pydict()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(stage) == input_df.columns for stage in stages)
    classified, filtered, deduped, redacted = (
        dict(zip(stage["doc_id"], stage["text"])) for stage in stages
    )
    assert -2 not in classified and {-1, -3, -20} <= classified.keys()
    assert (
        filtered[-10] == texts[4]
        and filtered[-21] == texts[13]
        and not {-20, -40, -41, None} & filtered.keys()
    )
    assert {-3, -4, -5} <= filtered.keys() and {-3, -4, -5} & deduped.keys() == {-5}
    assert (
        redacted.keys() == deduped.keys()
        and len(redacted) == len(stages[-1]["doc_id"]) > 0.6 * sample_df.count()
    )
    assert (
        redacted[-1] == texts[0] and redacted[-6] == f"{texts[3]} password = [REDACTED]"
    )

    packed = dict.fromkeys(redacted, b"")
    for chunk in sorted(chunks):
        packed[chunk.doc_id] += chunk.ids
    assert list(packed.values()) == list(
        map(pack_ids, reference_token_ids(list(redacted.values())))
    )


def test_empty_input(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample, tmp_path, monkeypatch
):
    def make_stages(*conditions):
        return [
            (f"stage_{n}", lambda _, docs, __, cond=cond: docs.filter(cond))
            for n, cond in enumerate(conditions)
        ]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        make_stages("doc_id < 10", "raise_error('stopped') is null"),
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, sample, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        make_stages("raise_error('done twice') is null", "doc_id > 7"),
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, sample, str(tmp_path)).collect()
    ) == [8, 9]
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, f"{tmp_path}/other", str(tmp_path))
