"""Tests for ML models, evaluated on held-out data. All reviewer comments here are synthetic."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from evenmark.jobs import JOBS
from evenmark.sources.stored import read_stored_table
from tests.helpers import (
    query_application_reviews,
    assert_rows_equal,
    make_entry,
    collect_sorted,
    run_sql,
    write_table,
)


def roc_area(labels, probabilities):
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    return (
        np.sign(np.subtract.outer(probabilities[labels], probabilities[~labels])).mean()
        + 1
    ) / 2


def copy_tables(source_dir: str, target_dir: Path, **transforms) -> str:
    """Copy the named tables, applying each table's transform to its rows."""
    for table, transform in transforms.items():
        write_table(
            target_dir,
            table,
            transform(pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()),
        )
    return str(target_dir)


def get_cohorts_since(data_dir: str, year: int) -> set[int]:
    return {
        cohort
        for (cohort,) in run_sql(
            data_dir, f"SELECT cohort_id FROM cohorts WHERE cycle_year >= {year}"
        )[1]
    }


def test_invite_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_rows = collect_sorted(
        JOBS["interview_invite_model"](spark, sample_dir, str(tmp_path))
    )
    _, ground_truth = run_sql(
        sample_dir,
        """SELECT DISTINCT cohort_id, cas_id, (cohort_id, cas_id) IN (SELECT (cohort_id, cas_id) FROM panel_exports)
           FROM app_exports_votes JOIN cohorts USING (cohort_id) WHERE cycle_year >= 2023 ORDER BY ALL""",
    )
    assert [row[:3] for row in scored_rows] == ground_truth
    *_, invited, probabilities = zip(*scored_rows)
    assert roc_area(invited, probabilities) >= 0.8
    assert np.mean(probabilities) == pytest.approx(np.mean(invited), abs=0.08)
    metrics = read_stored_table(spark, f"{tmp_path}/invite_model_quality").first()
    assert metrics.roc_area == pytest.approx(roc_area(invited, probabilities), abs=1e-3)
    assert metrics.converged and metrics.iterations > 1
    assert (tmp_path / "invite_model" / "v000001" / "metadata").is_dir()

    holdout_cohorts = get_cohorts_since(sample_dir, 2023)
    masked_dir = copy_tables(
        sample_dir,
        tmp_path / "blind",
        app_exports_votes=list,
        cohorts=list,
        panel_exports=lambda rows: [
            row for row in rows if row["cohort_id"] not in holdout_cohorts
        ],
    )
    assert [
        row[-1]
        for row in collect_sorted(JOBS["interview_invite_model"](spark, masked_dir))
    ] == pytest.approx(probabilities)


def test_interview_forecast_beats_mean_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_rows = collect_sorted(
        JOBS["interview_score_forecast"](spark, sample_dir, str(tmp_path))
    )
    *_, actual, predicted = map(np.array, zip(*scored_rows))
    metrics = read_stored_table(spark, f"{tmp_path}/interview_score_quality").first()
    assert metrics.rmse == pytest.approx(np.sqrt(np.mean((actual - predicted) ** 2)))
    assert metrics.baseline_rmse >= actual.std()
    assert metrics.rmse <= 0.96 * metrics.baseline_rmse

    holdout_cohorts = get_cohorts_since(sample_dir, 2022)
    score_override = {"interview_leadership_score_0": "1"}
    masked_dir = copy_tables(
        sample_dir,
        tmp_path / "blind",
        cohorts=list,
        panel_exports=lambda rows: [
            row | score_override if row["cohort_id"] in holdout_cohorts else row
            for row in rows
        ],
    )
    masked_predictions = {
        row[:2]: row[-1]
        for row in collect_sorted(JOBS["interview_score_forecast"](spark, masked_dir))
    }
    assert [masked_predictions[row[:2]] for row in scored_rows] == pytest.approx(
        predicted
    )


def test_overdue_forecast_beats_mean_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    deadlines = dict(
        run_sql(sample_dir, "SELECT cohort_id, review_deadline FROM cohorts")[1]
    )
    reviews = query_application_reviews(
        sample_dir, "cohort_id, cas_id, slot, reviewer_id, score, entered_at, entry_id"
    )
    overdue = {row[-1]: row[:5] for row in reviews if row[5] > deadlines[row[0]]}
    on_time_mean = np.mean([row[4] for row in reviews if row[-1] not in overdue])

    scored_rows = collect_sorted(JOBS["overdue_score_forecast"](spark, sample_dir))
    assert_rows_equal([row[:5] for row in scored_rows], overdue.values())
    *_, actual, predicted = map(np.array, zip(*scored_rows))
    assert 0 <= predicted.min() and predicted.max() <= 45
    assert np.linalg.norm(predicted - actual) <= 0.8 * np.linalg.norm(
        on_time_mean - actual
    )

    masked_dir = copy_tables(
        sample_dir,
        tmp_path,
        cohorts=list,
        score_entries=lambda rows: [
            row | {"score": 1.0} if row["entry_id"] in overdue else row for row in rows
        ],
    )
    assert [
        row[-1]
        for row in collect_sorted(JOBS["overdue_score_forecast"](spark, masked_dir))
    ] == pytest.approx(predicted)


def test_comment_model_predicts_votes_from_text(spark, sample_dir):
    *_, voted_yes, probabilities = zip(
        *collect_sorted(JOBS["comment_vote_model"](spark, sample_dir))
    )
    assert roc_area(voted_yes, probabilities) >= 0.85


def make_comment_row(
    cohort_id: int, cas_id: int, vote: str, question: str, text: str
) -> dict:
    cells = {"assignments_application_scoring_score_0": "20", "vote_yes_score_0": vote}
    return {
        "cohort_id": cohort_id,
        "cas_id": cas_id,
        **cells,
        f"vote_{question}_comments_0": text,
    }


def test_comment_model_uses_full_text_and_no_other_features(spark, tmp_path):
    train_rows = [
        make_comment_row(
            1, n, str(n % 2), "yes", ["a poor essay", "a fine essay"][n % 2]
        )
        for n in range(40)
    ]
    texts = [
        ("yes", "fine essay"),
        ("no", "FINE Essay"),
        ("no", "essay " * 5000 + "poor"),
        ("no", "…"),
        ("no", "NA"),
    ]
    holdout_rows = [
        make_comment_row(2, n, "0", question, text)
        for n, (question, text) in enumerate(texts)
    ]
    write_table(
        tmp_path,
        "cohorts",
        [{"cohort_id": 1, "cycle_year": 2022}, {"cohort_id": 2, "cycle_year": 2023}],
    )
    scored_df = JOBS["comment_vote_model"](
        spark,
        write_table(
            tmp_path, "app_exports_votes", train_rows + holdout_rows + holdout_rows
        ),
    )
    positive_prob, uppercase_prob, trailing_negative_prob, no_tokens_prob = (
        row[-1] for row in collect_sorted(scored_df)
    )
    assert (
        positive_prob
        == uppercase_prob
        > 0.9
        > no_tokens_prob
        > 0.1
        > trailing_negative_prob
    )


def test_reviewer_styles_form_compact_clusters(spark, sample_dir):
    reviewers_df = JOBS["reviewer_styles"](spark, sample_dir)
    features_sql = """DISTINCT cohort_id, reviewer_id, count(*) OVER (PARTITION BY cohort_id, reviewer_id),
                avg(score) OVER (PARTITION BY cohort_id, reviewer_id) - avg(score) OVER (PARTITION BY cohort_id),
                stddev_pop(score) OVER (PARTITION BY cohort_id, reviewer_id)"""
    expected = [
        row
        for row in query_application_reviews(sample_dir, features_sql)
        if row[1] is not None and row[2] >= 5
    ]
    actual = collect_sorted(reviewers_df)
    assert_rows_equal([row[:5] for row in actual], expected)

    points, styles = np.array([row[3:5] for row in actual]), np.array(
        [row[5] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(styles) == {0, 1, 2, 3}
    centroids = np.array([points[styles == style].mean(axis=0) for style in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == styles) >= 0.9
    assert ((points - centroids[styles]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("reviewers", [1, 2])
def test_single_or_identical_reviewers_are_assigned_to_cluster_zero(
    spark, tmp_path, reviewers
):
    entries = [
        make_entry(n, cas_id=n, reviewer_id=n // 5, score=float(n % 5))
        for n in range(5 * reviewers)
    ]
    styles_df = JOBS["reviewer_styles"](
        spark, write_table(tmp_path, "score_entries", entries)
    )
    assert collect_sorted(styles_df, "style") == [(0,)] * reviewers


def test_non_convergence_is_reported(spark, awkward_dir, tmp_path):
    JOBS["comment_vote_model"](
        spark, awkward_dir, str(tmp_path), max_iterations=1, word_buckets=64
    )
    assert collect_sorted(
        read_stored_table(spark, f"{tmp_path}/comment_vote_quality"),
        "iterations",
        "converged",
    ) == [(1, False)]


@pytest.mark.parametrize("candidates", [20, 400])
def test_topics_in_a_quarter_of_comments_become_themes(spark, tmp_path, candidates):
    topics = ["research poster", "ward round notes", "teaching plan", "career goal"]
    rows = [
        make_comment_row(1, n, "1", "yes", f"I liked the {topics[n % 4]}.")
        for n in range(candidates)
    ]
    themes_df = JOBS["comment_themes"](
        spark, write_table(tmp_path, "app_exports_votes", rows)
    )
    assert collect_sorted(themes_df, "cas_id", "theme") == [
        (n, topics[n % 4]) for n in range(candidates)
    ]


def test_themes_recover_synthetic_topics(spark, tmp_path):
    rng = random.Random(6)
    topic_words = [
        [f"{topic}{n}" for n in range(6)]
        for topic in ("ward", "poster", "team", "grade", "café", "goal")
    ]
    rows = [
        make_comment_row(
            1,
            cas_id,
            "1",
            "yes",
            " ".join(
                f"I noted the {' '.join(rng.sample(words, 2))}." for _ in range(4)
            ),
        )
        for cas_id, words in enumerate(topic_words * 40)
    ]
    rows += [
        make_comment_row(1, 900, "1", "no", "NA"),
        make_comment_row(1, 901, "1", "no", "?!"),
        *rows[:5],
    ]
    themes = JOBS["comment_themes"](
        spark, write_table(tmp_path, "app_exports_votes", rows)
    ).collect()
    assert max(Counter((row.cas_id, row.theme_rank) for row in themes).values()) == 1
    top_themes = {row.cas_id: row for row in themes if row.theme_rank == 1}
    assert set(top_themes) == set(range(240))
    assert (
        np.mean(
            [
                row.theme.split()[0] in topic_words[cas_id % 6]
                for cas_id, row in top_themes.items()
            ]
        )
        >= 0.9
    )
    assert not any("noted" in row.theme for row in themes)
