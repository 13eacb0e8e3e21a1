import numpy as np

from wattledger.operators.low_rank import Cohort, Fit


def test_weekly_fit_report_stores_one_triangle_per_symmetric_matrix():
    tensor = np.random.default_rng(0).normal(size=(3, 4, 168))
    fit = Fit(tensor.shape, "tubal", 1e-7, 10)
    fit.learn(Cohort(tensor, (1,)).advance(fit.move, [])[1])
    assert len(fit.move.measure(tensor)) == 4 * 168 * 169 // 2
