"""End-to-end CLI tests, from JSON ingestion to question answering."""

import json

import pytest

from clausemill.cli import main
from clausemill.plans.generation import GenerationError
from clausemill.sources.store import StoredTable
from tests.builders import make_df, qa, collect_tuples

KEYWORDS_BY_TYPE = {
    "Supply Agreement": "bolts pallets shipment",
    "License Agreement": "patent royalty trademark",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str, *extra_args: str) -> str:
        main([*command.replace("@", f"{tmp_path}/").split(), *extra_args])
        return capsys.readouterr().out

    return run_command


def write_corpus(folder) -> None:
    articles = []
    for contract_type, keywords in KEYWORDS_BY_TYPE.items():
        paragraph = {
            "context": f"{keywords} " * 5 + "\nGoverning law: Ohio",
            "qas": [qa(text="Ohio")],
        }
        articles += [
            {"title": f"{i} {contract_type}", "paragraphs": [paragraph]}
            for i in range(5)
        ]
    folder.mkdir(parents=True)
    (folder / "all.json").write_text(json.dumps({"data": articles}))


def test_pipeline_runs_end_to_end(spark, tmp_path, run):
    def read_table(name: str, *columns: str) -> list[tuple]:
        return collect_tuples(StoredTable(spark, tmp_path / name).read(), *columns)

    write_corpus(tmp_path / "files" / "train")
    write_corpus(tmp_path / "files" / "test")
    run("import-articles --deliveries @files --corpus @corpus --strict")
    assert "|unchanged|   20|" in run(
        "merge-deliveries --corpus @corpus --deliveries @files --output @merged"
    )

    assert "macro avg" in run(
        "train-baseline --corpus @corpus --model @model --folds 2"
    )
    run("predict --corpus @corpus --model @model --output @types")
    assert all(
        predicted in filename
        for filename, predicted in read_table(
            "types/predictions", "filename", "predicted"
        )
    )

    run("extract-clauses --corpus @corpus --output @clauses --max-articles 3")
    assert ("ALL", 3, 3, 1.0, 0) in read_table("clauses/accuracy")

    run("build-index --corpus @corpus --collections @collections")
    hits = run(
        "search --collections @collections --hits 2 --question", "patent royalty"
    )
    assert hits.count("License Agreement_chunk_0") == 2
    make_df(spark, [(1, "bolts")], "query_id bigint, question string").write.parquet(
        f"{tmp_path}/questions"
    )
    answers = run(
        "answer-questions --collections @collections --questions @questions --output @rag"
    )
    assert "[Source: 0 Supply Agreement]" in answers
    assert "[Source: 0 Supply" in run(
        "watch-questions --collections @collections --questions @questions --output @new"
    )
    assert "precision_at_5" in run(
        "evaluate-search --corpus @corpus --questions @questions --output @relevance"
    )

    run("watch-deliveries --deliveries @files --output @watched")
    assert len(read_table("watched/delivered")) == 20
    run("watch-index --deliveries @files --collections @collections --name live")
    assert (
        spark.read.parquet(
            *run("locate --table @collections/live --compact").split()
        ).count()
        == 10
    )


def test_trains_head_and_answers_question_from_named_files(spark, tmp_path, run):
    write_corpus(tmp_path / "files" / "new")
    run(
        "load-files --files train=@files/new/all.json,test=@files/new/all.json --output @corpus"
    )
    with pytest.raises(FileNotFoundError, match="no finished model"):
        run("classify-deliveries --model @head --deliveries @files --output @types")
    assert "macro_f1" in run(
        "train-head --corpus @corpus --model @head --steps-per-epoch 1"
    )
    run("classify-deliveries --model @head --deliveries @files --output @types")
    predictions = collect_tuples(
        StoredTable(spark, tmp_path / "types/predictions").read(),
        "title_type",
        "predicted",
    )
    assert len(predictions) == 10 and all(
        title_type == predicted for title_type, predicted in predictions
    )

    run("build-index --corpus @corpus --collections @collections")
    assert "|License Agreement|    5|" in run("reembed --collections @collections")
    output_lines = run(
        "ask --collections @collections --hits 1 --question", "patent royalty"
    ).splitlines()
    assert output_lines[0].startswith(
        "1. 0 License Agreement: patent royalty trademark"
    )
    assert output_lines[1:] == ["Answer: [Source: 0 License Agreement]"]


def test_export_can_be_reconciled_as_delivery(odd_folder, tmp_path, run):
    root = run(
        "export-corpus --output @export --articles-per-file 100000 --corpus", odd_folder
    ).splitlines()[0]
    (tmp_path / "list.txt").write_text("train/0000000000.json\ntrain/0000000001.json\n")
    report = run(
        "reconcile-deliveries --delivery-list @list.txt --output @checked --root", root
    )
    assert (
        "| missing|    1|" in report
        and "|      ok|    1|" in report
        and "|unlisted|" in report
    )


def test_strict_mode_aborts_on_first_failed_call(odd_folder, run):
    generator_option = "--generator tests.builders:RefusingGenerator"
    with pytest.raises(GenerationError, match="1 of 1 requests"):
        run(
            f"extract-clauses --output @clauses --strict --concurrency 1 {generator_option} --corpus",
            odd_folder,
        )


def test_resumes_logged_models_with_generator_factory(odd_folder, run):
    log_path = f"{odd_folder}/llm_replies.parquet"
    factory_option = "--generators tests.builders:FixedGenerator"
    report = run(
        f"resume-extractions --output @resumed {factory_option} --replies",
        log_path,
        "--corpus",
        odd_folder,
    )
    assert "unanswered" in report and "true" not in report


def test_finds_outages_and_compares_models_from_call_log(odd_folder, run):
    log_path = f"{odd_folder}/llm_replies.parquet"
    assert "broken" in run(
        "find-outages --output @calls --min-requests 20 --replies", log_path
    )
    assert "worst_case" in run(
        "compare-models --output @calls --baseline small --replies",
        log_path,
        "--corpus",
        odd_folder,
    )


def test_runs_query_by_name(odd_folder, run):
    assert "Supply Agreement" in run(
        "query --name corpus.class_counts --output @counts --tables", odd_folder
    )


def test_loads_models_by_import_path(odd_folder, run):
    generator_option = "--generator clausemill.models.generators:ClauseLineGenerator"
    assert "true" not in run(
        f"evaluate-extractors --output @scores {generator_option} --corpus", odd_folder
    )


def test_rejects_invalid_overlap_before_reading_input(run):
    with pytest.raises(ValueError, match="overlap"):
        run(
            "build-index --corpus @missing --collections @collections --chunk-size 50 --overlap 50"
        )
