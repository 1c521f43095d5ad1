import numpy as np
import pandas as pd
import pytest

from tonewright import runtime
from tonewright.operators.evaluation.binned import binned_areas
from tonewright.operators.evaluation.curves import curve_areas

N_ROWS = 30_000

# Run name -> (positive class rate, function mapping a noisy margin to a score).
SCORE_DISTRIBUTIONS = {
    "margins": (0.5, lambda margin: 1e6 * margin**3),
    "saturated": (0.5, lambda margin: 1 / (1 + np.exp(-40 * margin))),
    "narrow": (0.5, lambda margin: 0.5 + 1e-10 * margin),
    "rare_good": (0.002, np.positive),
    "rare_bad": (0.998, np.positive),
    "only_good": (1.0, np.positive),
    "only_bad": (0.0, np.positive),
    "few_scores": (0.5, lambda margin: margin.round(2)),
    "constant": (0.2, np.zeros_like),
}


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory):
    rng = np.random.default_rng(3)
    scores_dir = tmp_path_factory.mktemp("scores")
    for run, (positive_rate, score_fn) in SCORE_DISTRIBUTIONS.items():
        labels = (rng.random(N_ROWS) < positive_rate).astype(float)
        pd.DataFrame(
            {"run": run, "label": labels, "score": score_fn(rng.normal(2 * labels - 1))}
        ).to_parquet(scores_dir / run)
    return spark.read.parquet(str(scores_dir))


@pytest.mark.parametrize("broadcast_limit", [runtime.MAX_BROADCAST_BYTES, 0])
def test_binned_areas_are_close_for_all_distributions_and_exact_for_low_cardinality(
    scores, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_limit)
    exact = {row.run: row for row in curve_areas(scores, ["run"]).collect()}
    binned = {row.run: row for row in binned_areas(scores, ["run"]).collect()}
    assert binned.keys() == exact.keys()
    for run, row in binned.items():
        pr_tolerance, auc_tolerance = (
            (1e-12, 1e-12) if run in ("few_scores", "constant") else (0.01, 0.002)
        )
        assert row.n_rows == N_ROWS
        assert row.pr == pytest.approx(exact[run].pr, abs=pr_tolerance), run
        assert row.auc == pytest.approx(exact[run].auc, abs=auc_tolerance), run
