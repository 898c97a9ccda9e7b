"""Groups of tables stay whole when a run stops midway, in either mode."""

import os

import pytest

from tripwise.sources.sinks import TableGroupWriter, input_fingerprint


def _value(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, name)).first()[0]


def _start(spark, folder, value, tables, mode="errorifexists", inputs=()):
    """Begin a run that writes ``value`` to ``tables``; returns it unfinished, with what was pending."""
    run = TableGroupWriter(spark, folder, ["a", "b"], mode, inputs)
    pending = run.prepare()
    for name in tables:
        run.write(name, spark.createDataFrame([(value,)], "v int"))
    return run, pending


def test_stopped_overwrite_is_not_complete_and_resumes(spark, scratch):
    _start(spark, scratch, 1, ["a", "b"])[0].finish()
    with pytest.raises(FileExistsError):
        _start(spark, scratch, 2, [])
    _start(spark, scratch, 2, ["a"], mode="overwrite")
    run, pending = _start(spark, scratch, 2, ["b"])
    assert run.resuming and pending == ["b"]
    run.finish()
    assert (_value(spark, scratch, "a"), _value(spark, scratch, "b")) == (2, 2)
    with pytest.raises(FileExistsError):
        _start(spark, scratch, 3, [])


def test_changed_inputs_are_not_mixed(spark, scratch):
    target, inputs = os.path.join(scratch, "out"), []
    for name in ("first", "second"):
        spark.range(3).write.parquet(os.path.join(scratch, name))
        inputs.append([spark.read.parquet(os.path.join(scratch, name))])
    _start(spark, target, 1, ["a"], inputs=inputs[0])
    with pytest.raises(ValueError, match="changed"):
        _start(spark, target, 2, ["b"], inputs=inputs[1])
    assert _start(spark, target, 2, [], "overwrite", inputs[1])[1] == ["a", "b"]


def test_a_file_replaced_in_place_is_another_input(spark, scratch):
    path = os.path.join(scratch, "with blank.csv")
    prints = []
    for text in ("a\n1\n", "a\n22\n"):
        with open(path, "w") as file:
            file.write(text)
        prints.append([input_fingerprint([spark.read.csv(path, header=True)]) for _ in range(2)])
    assert prints[0][0] == prints[0][1] != prints[1][0] == prints[1][1]
