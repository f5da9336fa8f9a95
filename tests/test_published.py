"""Published files read line by line; all lines are made up for the tests."""

from datetime import date, datetime

from metroflux.plans import reference


def landed(spark, folder, files):
    rows = [(path, n, line) for path, lines in files.items() for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "path string, line_number long, line string").write.parquet(f"{folder}/landed_lines.parquet")
    return str(folder)


def test_months_without_a_day_have_no_means(spark, tmp_path):
    rows = [(date(2016, 1, 4), 1.0, None, 10.0, 0.0), (date(2016, 1, 5), 3.0, 2.0, None, 0.0), (date(2016, 3, 1), 5.0, 0.0, 4.0, 2.0)]
    spark.createDataFrame(rows, "obs_date date, prcp double, snow double, tmax double, tmin double").write.parquet(f"{tmp_path}/weather_daily.parquet")
    means = [tuple(r) for r in reference.monthly_weather_means(spark, str(tmp_path)).orderBy("bucket").collect()]
    assert means == [(date(2016, 1, 31), 2.0, 2.0, 5.0), (date(2016, 2, 29), None, None, None), (date(2016, 3, 31), 5.0, 0.0, 3.0)]
