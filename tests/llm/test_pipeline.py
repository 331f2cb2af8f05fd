import random

import corpus_pipeline
from tests.llm.corpus import reference_token_ids, random_text, write_documents


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: random_text(rng, 80) for n in range(30)}
    low_quality = {n: random_text(rng, 80).replace(" ", "!! ") for n in range(30, 50)}
    footer = random_text(rng, 30)
    # Document 53 is document 0 rewrapped: it has the same word shingles but no identical lines.
    edge_cases = {
        50: random_text(rng, 45),
        51: f"{random_text(rng, 60)}\n{footer}",
        52: f"{random_text(rng, 60)}\n{footer}.",
        53: clean[0].replace(" ", "\n", 40),
        54: None,
    }
    labels = [*((n, 1) for n in range(25)), *((n, 0) for n in range(30, 45))]
    rows = [*(clean | low_quality | edge_cases).items(), (1, clean[1])]
    data_dir = write_documents(tmp_path, rows, labels)

    docs_df, outputs = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        input_dtypes, docs_df = docs_df.dtypes, spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_dtypes
        outputs.append({row.doc_id: row for row in docs_df.collect()})
    assert outputs[0].keys() - {54} == {*clean, 50, 51, 52, 53}
    assert outputs[1].keys() == outputs[2].keys() == {*clean, 51, 52, 53}
    assert [outputs[2][n].text for n in (51, 52)] == [
        edge_cases[51],
        edge_cases[52].split("\n")[0],
    ]
    assert outputs[2][52].n_chars == len(outputs[2][52].text)
    assert outputs[3].keys() == {*clean, 51, 52}

    packed = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    lengths = (
        len(ids) + 1
        for ids in reference_token_ids(row.text for row in outputs[3].values())
    )
    assert sorted((row.doc_id, row.length) for row in packed) == sorted(
        zip(outputs[3], lengths)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
