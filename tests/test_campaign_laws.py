"""Laws the campaign impact outputs obey on the real tables."""

import datetime as dt

import pytest

from feedlens.operators.cleaning import CLEAN_ACTIONS_DUCKDB_CTE
from feedlens.plans import campaign

from .conftest import duck_for


@pytest.fixture(scope="module")
def path(data_root):
    return f"{data_root}/sf0.01"


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_summary_laws(spark, path):
    rows = campaign.campaign_impact_job(spark, path).collect()
    assert {r["metric"] for r in rows} == {"views", "new_posts", "ctr", "dau", "avg_views", "avg_likes"}
    s = _by(rows, "metric", "scope")
    series = campaign.metric_series_job(spark, path).collect()
    for m in {r["metric"] for r in rows}:
        avg, cum = s[(m, "average")], s[(m, "cumulative")]
        if avg["status"] != "ok":
            assert avg["predicted"] is None
            continue
        post = [r["value"] for r in series if r["metric"] == m and str(r["day"]) >= "2024-01-12" and r["value"] is not None]
        assert cum["predicted"] == pytest.approx(avg["predicted"] * len(post))
        assert cum["actual"] == pytest.approx(sum(post))
        for r in (avg, cum):
            assert r["predicted_lower"] <= r["predicted"] <= r["predicted_upper"]
            assert r["abs_effect_lower"] <= r["abs_effect"] <= r["abs_effect_upper"]
            assert r["significant"] == (r["abs_effect_lower"] > 0 or r["abs_effect_upper"] < 0)


def test_daily_outputs_agree_with_summary(spark, path):
    fc = _by(campaign.impact_forecast_job(spark, path).collect(), "metric", "day")
    pw = campaign.impact_pointwise_job(spark, path).collect()
    for r in pw:
        f = fc[(r["metric"], r["day"])]
        if f["predicted"] is None or f["actual"] is None:
            assert r["effect"] is None
            continue
        assert r["effect"] == f["actual"] - f["predicted"]
        assert r["effect_lower"] == f["actual"] - f["predicted_upper"]
        assert r["effect_upper"] == f["actual"] - f["predicted_lower"]
    posts = {}
    for (m, d), f in fc.items():
        if f["period"] == "post" and f["predicted"] is not None:
            posts.setdefault(m, []).append(f)
    for m, rows in posts.items():
        assert len({f["predicted"] for f in rows}) == 1
        widths = [f["predicted_upper"] - f["predicted_lower"] for f in sorted(rows, key=lambda f: f["day"])]
        assert all(b >= a - 1e-12 for a, b in zip(widths, widths[1:]))
    cum = campaign.impact_cumulative_job(spark, path).collect()
    summ = _by(campaign.campaign_impact_job(spark, path).collect(), "metric", "scope")
    for m in posts:
        last = max((r for r in cum if r["metric"] == m), key=lambda r: r["day"])
        s = summ[(m, "cumulative")]
        assert last["cum_effect"] == pytest.approx(s["abs_effect"])
        assert last["cum_lower"] == pytest.approx(s["abs_effect_lower"])
        assert last["cum_upper"] == pytest.approx(s["abs_effect_upper"])


def test_every_campaign_and_segment(spark, path):
    rows = campaign.campaigns_impact_all_job(spark, path).collect()
    assert {r["campaign_id"] for r in rows} == {11, 12}
    seg = campaign.impact_by_segment_job(spark, path).collect()
    assert {r["os"] for r in seg} == {"Android", "iOS"}
    for group in (rows, seg):
        keyed = {}
        for r in group:
            keyed.setdefault(tuple(r[k] for k in r.asDict() if k in ("campaign_id", "os", "metric")), {})[r["scope"]] = r
        for pair in keyed.values():
            if pair["average"]["status"] == "ok":
                k = round(pair["cumulative"]["actual"] / pair["average"]["actual"]) if pair["average"]["actual"] else None
                if k:
                    assert pair["cumulative"]["predicted"] == pytest.approx(pair["average"]["predicted"] * k)


def test_likes_drivers_match_a_count_by_user(spark, path):
    rows = campaign.campaign_likes_drivers_job(spark, path).collect()
    log = duck_for(path).execute(f"WITH {CLEAN_ACTIONS_DUCKDB_CTE} SELECT user_id, day, action FROM clean").df()
    day = log["day"].dt.date
    campaigns = spark.read.parquet(f"{path}/campaigns.parquet").collect()
    assert len(rows) == 5 * len(campaigns)
    for c in campaigns:
        back = dt.timedelta(weeks=-(-((c["end_day"] - c["start_day"]).days + 1) // 7))
        counts = {}
        for k, (a, b) in enumerate([(c["start_day"] - back, c["end_day"] - back), (c["start_day"], c["end_day"])]):
            for (user, action), n in log[(day >= a) & (day <= b)].groupby(["user_id", "action"]).size().items():
                counts.setdefault(user, [0, 0, 0, 0])[2 * k + (action == "view")] = n
        want = {d: [0, 0.0] for d in ("arrived", "left", "viewing", "liking", "unsplit")}
        for l0, v0, l1, v1 in counts.values():
            if not l0 + v0:
                parts = {"arrived": l1}
            elif not l1 + v1:
                parts = {"left": -l0}
            elif not v0 or not v1:
                parts = {"unsplit": l1 - l0}
            else:
                parts = {"viewing": (v1 - v0) * (l0 / v0 + l1 / v1) / 2, "liking": (l1 / v1 - l0 / v0) * (v0 + v1) / 2}
            for driver, change in parts.items():
                want[driver][0] += 1
                want[driver][1] += change
        got = {r["driver"]: (r["users"], r["likes_change"]) for r in rows if r["campaign_id"] == c["campaign_id"]}
        assert got == {d: (n, pytest.approx(x)) for d, (n, x) in want.items()}
        assert sum(x for _, x in got.values()) == pytest.approx(sum(u[2] - u[0] for u in counts.values()))
