"""Durations of made-up postings, worked out by hand."""

from __future__ import annotations

from jobstar.operators import market


def test_open_postings_count_until_they_were_last_seen(spark):
    runs = {"a": (1, 3), "b": (1, 3), "c": (1, 6), "d": (2, 30), "e": (28, 29), None: (1, 31)}
    rows = [(url, "Cloud Analyst" if url == "a" else "Cloud", f"s/2024/10/{day:02}/f.csv") for url, days in runs.items() for day in days]
    rows += [rows[0], ("f", "Cloud", "unreadable"), ("g", None, "s/2024/10/01/f.csv")]
    found = market.vacancy_durations(spark.createDataFrame(rows, "job_url string, job_title string, source_file string")).collect()
    # Lasting 1 (open), 2, 2, 5 and 28 (open) days.
    assert sorted((r.role, r.days, r.at_risk, r.closed, round(r.share_open, 6)) for r in found) == [
        ("analyst", 2, 1, 1, 0.0), ("cloud", 2, 4, 2, 0.5), ("cloud", 5, 2, 1, 0.25)]
