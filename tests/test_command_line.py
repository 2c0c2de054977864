import pytest
from pyspark.errors import AnalysisException

from tideway.__main__ import main
from tideway.jobs import discover_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_does_not_overwrite_output(
    spark, small_data_dir, tmp_path
):
    argv = [
        "stations_in_bbox",
        small_data_dir,
        "--lat-coords",
        "90",
        "-90",
        "--lon-coords",
        "-180",
        "180",
    ]
    argv += ["--output", str(tmp_path / "output")]
    main([*argv, "--result", str(tmp_path / "result")])
    stations_with_coords = discover_jobs()["station_catalog"](
        spark, small_data_dir
    ).dropna(subset=["lat", "lon"])
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == stations_with_coords.count()
        > 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
