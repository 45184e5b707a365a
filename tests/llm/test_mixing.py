import random

import numpy as np
import pytest

from moodmill.llm import queries, raking, salting
from moodmill.llm.mixing import (
    MARGINS,
    MixtureConfig,
    mix_documents,
    compute_sampling_decisions,
)
from moodmill.llm.raking import rake
from moodmill.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import assert_tables_equal, frame, get_physical_plan

WEIGHTS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 3, "de": 1},
    "topic": {"art": 1, "law": 1, None: 2},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with correlated source, language and topic, skewed towards one source."""
    rng, rows = random.Random(1), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", "code", "spam"], [14, 3, 2, 1])[0]
        lang = "en" if rng.random() < (0.9 if source == "code" else 0.6) else "de"
        subject = rng.choices(
            ["art", "law", None], [3, 1, 2] if lang == "en" else [1, 3, 2]
        )[0]
        rows.append(
            (
                doc_id,
                "word " * rng.randint(1, 40 if source == "books" else 15),
                lang,
                source,
                subject,
            )
        )
    return frame(
        spark,
        "doc_id long, text string, lang string, source string, subject string",
        rows,
    )


def shares(decisions, margin, weight_col):
    token_totals = (
        (decisions.n_tokens * decisions[weight_col])
        .groupby(decisions[margin].fillna("null"))
        .sum()
    )
    return (token_totals[token_totals > 0] / token_totals.sum()).to_dict()


def test_sample_meets_all_three_marginal_targets(corpus):
    decisions = compute_sampling_decisions(
        corpus, MixtureConfig(WEIGHTS, token_share=0.2, topic_column="subject")
    ).toPandas()
    assert (decisions.n_tokens * decisions.probability).sum() == pytest.approx(
        0.2 * decisions.n_tokens.sum()
    )
    for margin, weights in WEIGHTS.items():
        targets = {value or "null": weight / 4 for value, weight in weights.items()}
        assert shares(decisions, margin, "probability") == pytest.approx(
            targets, abs=1e-5
        )
        assert shares(decisions, margin, "kept") == pytest.approx(targets, abs=0.02)


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    def collect_sampled_ids(df, seed=0):
        return sorted(
            row.doc_id
            for row in mix_documents(df, MixtureConfig(seed=seed))
            .select("doc_id")
            .collect()
        )

    assert (
        collect_sampled_ids(corpus)
        == collect_sampled_ids(corpus.repartition(7))
        != collect_sampled_ids(corpus, seed=1)
    )
    assert "Exchange hash" not in get_physical_plan(mix_documents(corpus))


def test_raking_preserves_cell_odds_ratios():
    tokens = np.array([400.0, 100, 200, 300])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    a, b, c, d = tokens * rake(
        tokens, levels, [np.array([60.0, 40]), np.array([30.0, 70])]
    )
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx(
        (60, 30, 400 * 300 / (100 * 200)), rel=1e-5
    )


def test_conflicting_targets_prioritize_first_margin_and_warn(caplog):
    levels = np.array([0, 1])
    probabilities = rake(
        np.array([100.0, 100]),
        [levels, levels],
        [np.array([20.0, 60]), np.array([40.0, 40])],
    )
    assert (
        probabilities == pytest.approx([0.2, 0.6])
        and "cannot all be met" in caplog.text
    )


def test_distributed_raking_matches_driver_side_raking(corpus, monkeypatch):
    host_expr = "CASE WHEN doc_id % 3 = 0 THEN 'largest' WHEN doc_id % 50 > 1 THEN concat(source, doc_id % 400) END"
    df = corpus.selectExpr(
        "doc_id", "text", "lang", "subject", f"{host_expr} AS source"
    )
    config = MixtureConfig(
        {"topic": {"art": 1, None: 2}},
        token_share=0.3,
        topic_column="subject",
        max_sweeps=2,
    )
    driver_result = compute_sampling_decisions(df, config).toArrow()
    monkeypatch.setattr(raking, "MAX_COLLECTED_CELLS", 100)
    monkeypatch.setattr(salting, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(salting, "_MIN_ROWS_PER_SALT", 100)
    monkeypatch.delattr(raking, "_fit_arrays")
    assert_tables_equal(compute_sampling_decisions(df, config), driver_result)
    assert {0, 1} < set(driver_result["probability"].to_pylist())


def test_source_smaller_than_its_target_is_fully_sampled(spark):
    rows = [
        (i, "one two", "en", "rare" if i < 10 else "common", 7) for i in range(1000)
    ]
    decisions = compute_sampling_decisions(
        frame(spark, SCHEMAS["documents"], rows), MixtureConfig(flattening=0)
    ).toPandas()
    assert decisions.groupby("source").probability.mean().to_dict() == pytest.approx(
        {"rare": 1, "common": 490 / 990}
    )


def test_query_flattens_every_marginal_distribution(spark, data_dir):
    decisions = queries.source_mixture(spark, data_dir).toPandas().assign(all=1)
    assert decisions.doc_id.is_unique and len(decisions) == 1000
    for margin in MARGINS:
        before, after = (
            shares(decisions, margin, weight_col).values()
            for weight_col in ("all", "probability")
        )
        assert min(before) < min(after) < max(after) < max(before)


def test_handles_edge_case_rows(spark):
    rows = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[4], (None, "no id", "en", "web", 5), (50, None, "xx", "void", None)]
    df = with_clashing_columns(frame(spark, SCHEMAS["documents"], rows))
    decisions = compute_sampling_decisions(df).collect()
    expected = sorted(
        ((row[0], len((row[1] or "").encode().split())) for row in rows), key=repr
    )
    assert (
        sorted(((row.doc_id, row.n_tokens) for row in decisions), key=repr) == expected
    )
    assert all(0 <= row.probability <= 1 for row in decisions)
    assert len({row for row in decisions if row.doc_id == 4}) == 1
    assert [row.kept for row in decisions if row.doc_id == 50] == [False]
    mixed_df = mix_documents(df)
    assert mixed_df.dtypes == df.dtypes and mixed_df.count() == sum(
        row.kept for row in decisions
    )


def test_handles_empty_input(spark):
    assert compute_sampling_decisions(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [
        {"token_share": 0},
        {"weights": {"host": {}}},
        {"weights": {"lang": {"en": -1}}},
        {"max_sweeps": 0},
    ],
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)
