import shutil

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tabulant.llm.queries import BPE_FILE, tokenizer_file
from tabulant.sources.tables import write_table
from tests.llm.texts import generate_prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage(spark, table, tmp_path):
    # Synthetic documents: clean ones with a shared footer, then one case for each stage.
    footer = "Follow us for more."
    item = generate_prose(50, 40)
    original = generate_prose(60, 3000)
    texts = {i: f"{generate_prose(i, 200)}\n{footer}" for i in range(12)}
    texts |= {20: "too short", 21: generate_prose(21, 200).upper(), 22: None}
    texts |= {30: original, 31: original, 32: f"{original} Extra."}
    texts |= {40: f"{generate_prose(40, 200)} {item}"} | dict.fromkeys(
        range(70, 85), generate_prose(70, 100)
    )
    rows = [(i, text, "aa", "web", len(text or "")) for i, text in texts.items()]
    table(SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table("item_id long, text string", [(0, item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file(BPE_FILE))
    expected = {i: generate_prose(i, 200) for i in range(12)} | {
        i: texts[i] for i in (0, 30, 70)
    }
    assert {row.doc_id: tokenizer.decode(row.token_ids) for row in result} == expected
    assert len(result) == len(expected)
    assert all(
        row.round_trips and row.n_chars == len(expected[row.doc_id]) for row in result
    )


def test_stages_handle_edge_case_rows_and_preserve_columns(
    spark, awkward, data_dir, tmp_path
):
    docs = awkward.withColumns(
        {"n_lines": lit("mine"), "n_chars": lit(None).cast("long")}
    )
    results = [
        write_table(stage(spark, docs, data_dir), f"{tmp_path}/{name}")
        for name, stage in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == [7, 9, 9, 13, 13]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert all(result.filter("n_lines != 'mine'").isEmpty() for result in results)


def test_handles_empty_input(spark, table, data_dir, tmp_path):
    table(SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copy(f"{data_dir}/benchmark.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
