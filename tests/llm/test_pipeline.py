"""Test the pipeline on a synthetic corpus with known outcomes, and on edge-case and empty input."""

import re
import subprocess
import sys
from array import array
from collections import Counter
from pathlib import Path

import pytest
from pyspark import cloudpickle

import corpus_pipeline
import rowgate.llm
from rowgate.llm.html_text import LineBlockConfig
from rowgate.sources.scratch import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    with_clashes,
)
from tests.support import tuples


def data_dir(spark, directory, docs, labels):
    docs.write.parquet(str(directory / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(str(directory / "labels.parquet"))
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    texts = {n: prose(n, 100, ("abcdefg", "tuvwxyz")[n % 2]) for n in range(180)}
    toxic_ids = set(range(120, 180))
    texts |= {n: f"{texts[n]} grawlix" for n in toxic_ids}
    texts |= {
        200: None,
        201: "1 2 3",
        210: texts[0],
        212: apply_random_edits(texts[2], 0, 1),
    }
    rows = [(n, text, ("ab", "xy")[n % 2], f"s{n % 3}") for n, text in texts.items()]
    docs = with_clashes(documents(spark, rows))
    input_dir = data_dir(
        spark, tmp_path, docs, [(n, int(n in toxic_ids)) for n in range(170)]
    )

    stage_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, input_dir))
        assert result.dtypes == docs.dtypes
        assert_extra_columns_preserved(docs := result)
        stage_counts.append(Counter(n for (n,) in tuples(docs, "doc_id")))
    assert stage_counts[0] == Counter(texts.keys() - toxic_ids)
    assert stage_counts[0] - stage_counts[1] == Counter([200, 201])
    assert stage_counts[2] == Counter(range(120))
    assert Counter(n % 3 for n in stage_counts[3].elements()) == {0: 75, 1: 30, 2: 15}

    pieces = corpus_pipeline.pack(spark, docs, input_dir).collect()
    packed_counts = Counter(
        (piece.doc_id, n) for piece in pieces for n in array("I", piece.token_ids)
    )
    mixed_ids = stage_counts[3].elements()
    assert packed_counts == Counter(
        (n, token) for n in mixed_ids for token in (*plain_ids(texts[n]), 1)
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_drops_only_duplicates_and_blank_texts_from_unlabelled_corpus(
    spark, tmp_path, rows
):
    pieces = corpus_pipeline.run(
        spark, data_dir(spark, tmp_path, documents(spark, rows), [])
    )
    expected = {None, *range(3, 11), 50} if rows else set()
    assert {n for (n,) in tuples(pieces, "doc_id")} == expected


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('<p>works'))"
    task = cloudpickle.dumps(LineBlockConfig().main_text)
    command = [sys.executable, "-I", "-c", script]
    assert (
        subprocess.check_output(command, input=task, cwd=tmp_path).strip() == b"works"
    )


@pytest.mark.usefixtures("spark")
def test_readme_examples_run(small_dir, tmp_path):
    readme = Path(rowgate.llm.__file__).with_name("README.md").read_text()
    namespace = {"data_dir": small_dir, "output_dir": str(tmp_path / "sequences")}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert any((tmp_path / "sequences").glob("*.parquet"))
