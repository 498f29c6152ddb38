"""Test special characters in filenames, distributed file listing and corpus export round trips."""

import json
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from clausemill.operators.packing import pack_articles
from clausemill.plans.corpus import InvalidDeliveryError
from clausemill.plans.export import export_corpus, get_export_folder
from clausemill.plans.reconcile import reconcile_deliveries
from clausemill.sources.deliveries import read_deliveries, read_named_files
from clausemill.sources.store import StoredTable
from clausemill.sources.trees import FileTree
from tests.builders import (
    article,
    corpus_file,
    make_df,
    qa,
    read_stored_tuples,
    collect_tuples,
)

SPECIAL_CHAR_FILENAMES = [
    "_b.json",
    ".d.json",
    "c[1].json",
    "{a,b}*?.json",
    "a b%20+#.json",
    "12:30 é\\.json.gz",
]


def write(root: Path, files: dict[str, str]) -> None:
    for path, body in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(body)


def test_read_named_files_handles_special_characters(spark, tmp_path):
    write(
        tmp_path,
        {f"_[in] %41/{name}": name for name in [*SPECIAL_CHAR_FILENAMES, "c1.json"]},
    )
    files = read_named_files(
        spark, {name: f"{tmp_path}/_[in] %41/{name}" for name in SPECIAL_CHAR_FILENAMES}
    )
    assert set(collect_tuples(files, "corpus", "source_file", "body")) == {
        (name,) * 3 for name in SPECIAL_CHAR_FILENAMES
    }


def test_read_deliveries_skips_hidden_paths(spark, tmp_path):
    write(
        tmp_path,
        dict.fromkeys(
            [
                "train/c[1].json",
                "train/_SUCCESS",
                "train/.upload",
                "_drafts/a.json",
                "top",
            ],
            "",
        ),
    )
    actual = collect_tuples(
        read_deliveries(spark, str(tmp_path)), "source_file", "corpus"
    )
    assert actual == [("c[1].json", "train"), ("top", tmp_path.name)]
    with pytest.raises(FileNotFoundError, match="no folder"):
        read_deliveries(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize("is_mounted", [True, False])
def test_nested_directory_listing_is_distributed_across_tasks(
    spark, tmp_path, is_mounted
):
    files = {f"train/{day}/{name}": name * day for day in range(30) for name in "ab"}
    write(tmp_path, files)
    unmounted_tree = FileTree(
        SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem()), tmp_path.name
    )
    tree = FileTree.at(spark, str(tmp_path)) if is_mounted else unmounted_tree
    listing = tree.files(spark).withColumn("task", F.input_file_name()).collect()
    assert sorted((row.path, row.n_bytes) for row in listing) == sorted(
        (path, len(files[path])) for path in files
    )
    assert (
        max(sum(other.task == row.task for other in listing) for row in listing)
        <= len(files) / 2
    )


def test_large_flat_directory_listing_is_distributed_across_tasks(spark, tmp_path):
    write(tmp_path, {str(size): "x" * size for size in range(60)})
    listing = (
        FileTree.at(spark, str(tmp_path))
        .files(spark, page_entries=6)
        .withColumn("task", F.input_file_name())
    )
    assert sorted(collect_tuples(listing, "path", "n_bytes")) == sorted(
        (str(size), size) for size in range(60)
    )
    assert max(count for _, count in listing.groupBy("task").count().collect()) <= 30


def test_write_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of"):
        FileTree.at(spark, f"{tmp_path}/tree").write(
            spark.range(1), F.lit("../escaped"), F.lit("x")
        )


def test_reconciliation_loads_listed_files_and_reports_all_others(
    spark, tmp_path, output
):
    # The last two files are synthetic and deliberately malformed.
    bodies = {
        "_1/[a].json": corpus_file("one", "x"),
        "extra": corpus_file("two", "x"),
        "cut": '{"da',
        ".odd": "{}",
    }
    write(tmp_path / "tree", bodies | {"../outside": corpus_file("three", "x")})
    manifest_paths = [
        "_1/[a].json",
        "_1/[a].json",
        "_1/*.json",
        "_1",
        "../outside",
        "cut",
        ".odd",
        "",
        None,
    ]
    job_args = (
        f"{tmp_path}/tree",
        make_df(spark, [(path,) for path in manifest_paths], "path string"),
        output,
    )
    with pytest.raises(InvalidDeliveryError):
        reconcile_deliveries(*job_args, strict=True)
    assert not StoredTable(spark, f"{output}/delivered").exists()
    assert collect_tuples(reconcile_deliveries(*job_args)) == [
        ("../outside", "missing", None, None),
        (".odd", "bad_layout", 2, None),
        ("_1", "missing", None, None),
        ("_1/*.json", "missing", None, None),
        ("_1/[a].json", "ok", len(bodies["extra"]), 1),
        ("cut", "unreadable", 4, None),
        ("extra", "unlisted", len(bodies["extra"]), None),
    ]
    assert read_stored_tuples(
        spark, f"{output}/delivered", "path", "article_pos", "title"
    ) == [("_1/[a].json", 0, "one")]
    assert read_stored_tuples(spark, f"{output}/quarantine", "body", "status") == [
        ('{"da', "unreadable"),
        ("{}", "bad_layout"),
    ]


def test_export_drops_only_invalid_records_and_rerun_leaves_no_stale_files(
    spark, output
):
    text = ' "\\\r\n\0 \U0001f600 '
    answers = [None, {"text": "a"}, {"text": "", "answer_start": -(2**63)}]
    unflagged_qa = {"question": "q", "answers": answers}
    answerable_qa = {"question": "", "is_impossible": False}
    rows = [
        article(7, text, text, None, {"answers": answers}, unflagged_qa, answerable_qa),
        article(-(2**62), "", None, qa(text="lost")),
        article(3, None, "untitled", qa()),
        article(5, "other", "x", corpus="../_odd"),
    ]
    for articles_per_file, filenames in (
        (1, ["0000000000.json", "0000000001.json"]),
        (2, ["0000000000.json"]),
    ):
        exported_df = export_corpus(
            make_df(spark, rows, "articles"), output, articles_per_file
        )
        train_dir = Path(get_export_folder(spark, output), "train")
        assert sorted(file.name for file in train_dir.iterdir()) == filenames
    valid_qas = [
        unflagged_qa | {"answers": answers[2:]},
        answerable_qa | {"answers": []},
    ]
    expected = [
        {"title": "", "paragraphs": []},
        {"title": text, "paragraphs": [{"context": text, "qas": valid_qas}]},
    ]
    assert json.loads((train_dir / filenames[0]).read_bytes()) == {"data": expected}
    article_positions = collect_tuples(exported_df.drop("paragraphs"))
    assert article_positions == [
        ("../_odd", 0, 0, "other"),
        ("train", 0, 0, ""),
        ("train", 0, 1, text),
    ]
    assert read_stored_tuples(spark, f"{output}/dropped") == [
        ("../_odd", 0, 0, 0, 0),
        ("train", 1, 2, 4, 6),
    ]


def test_pack_articles_orders_by_id_with_single_shuffle(spark):
    ids = [i**5 for i in range(-100, 101)]
    files = pack_articles(
        make_df(
            spark,
            [article(article_id, str(article_id), "x") for article_id in reversed(ids)],
            "articles",
        ),
        4,
    )
    assert files._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    titles = {
        row.file_no: [int(entry["title"]) for entry in json.loads(row.body)["data"]]
        for row in files.collect()
    }
    assert titles == {
        file_no: ids[4 * file_no : 4 * file_no + 4] for file_no in range(51)
    }
