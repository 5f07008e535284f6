"""End-to-end CLI tests, from an empty directory to a report. All news data is synthetic."""

from datetime import date

from econpulse.cli import main
from tests.comparison import collect_sorted_rows
from tests.tiny_model import write_tiny_model


def test_list_prints_reports_with_descriptions(capsys):
    main(["list"])
    assert "monthly_region_wide_view: Per month and region" in capsys.readouterr().out


def test_bootstrap_load_and_report(spark, tmp_path):
    (tmp_path / "news").mkdir()
    (tmp_path / "news" / "feed.csv").write_text(
        "Title,Time,Content\nCalm day,3/2/2020,no news\n"
    )
    (tmp_path / "scores.csv").write_text(
        "article_id,Date,Title,Sentiment_Score,Label\n1,2020-01-05,Rates rise,0.5,positive\n"
    )
    (tmp_path / "series.csv").write_text(
        "agency_code,indicator_code,obs_date,obs_value,fetched_at\n"
        "FRED,CPIAUCSL,2020-01-01,100,2024-01-01\n"
        "FRED,CPIAUCSL,2020-02-01,102,2024-01-01\n"
    )
    model_path = write_tiny_model(tmp_path / "model")
    warehouse_args = f"--warehouse {tmp_path}/warehouse --prefix cli_"
    series_args = f"--series {tmp_path}/series.csv --series-format csv"

    for command in [
        f"bootstrap {warehouse_args}",
        f"refresh {warehouse_args} {series_args} --scores {tmp_path}/scores.csv",
        f"ingest-news {warehouse_args} --news {tmp_path}/news --model {model_path}",
        f"report monthly_region_wide_view --tables {tmp_path}/warehouse --output {tmp_path}/out",
    ]:
        main(command.split())

    columns = ("month_date", "region_code", "avg_monthly_sentiment", "cpi_mom")
    expected = [(date(2020, 1, 1), "US", 0.5, None), (date(2020, 2, 1), "US", 0.0, 2.0)]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), *columns) == expected
    )
    assert (
        collect_sorted_rows(
            spark.table("cli_analytics.monthly_region_wide_view"), *columns
        )
        == expected
    )


def test_stream_processes_available_data_and_prints_table(
    spark, odd_folder, tmp_path, capsys
):
    main(
        f"stream monthly-sentiment --tables {odd_folder} --job-folder {tmp_path}".split()
    )
    assert "avg_monthly_sentiment" in capsys.readouterr().out
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
