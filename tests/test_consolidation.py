"""Consolidation checked against a brute-force literal prune chain, with 7-row smoothing."""

import os

import pytest

from stackrank.operators import consolidation as cons
from stackrank.plans import queries as q
from stackrank.plans.study import Study


def literal_chain(rows, continents):
    """Prunes each level against already pruned ancestors, exactly as the rules read."""
    by = {lvl: {} for lvl in range(8)}
    for r in rows:
        by[r.config_level][(r.date, r.geo_continent, r.country_code, r.domain, r.device_category, r.rtt_category)] = r.bidders
    l0 = {k[0]: v for k, v in by[0].items()}
    l2 = {(k[0], k[2]): v for k, v in by[2].items()}
    spread = {}
    for (d, cont, *_), b in by[1].items():
        for country, c in continents.items():
            if c == cont and (d, country) not in l2:
                spread[(d, country)] = b
    l12 = {**spread, **l2}
    out = {(d, "default", "default", "default", "default", 0): b for d, b in l0.items()}
    out.update({(d, c, "default", "default", "default", 1): b for (d, c), b in spread.items()})
    out.update({(d, c, "default", "default", "default", 2): b for (d, c), b in l2.items()})
    kept3 = {}
    for (d, _, c, _, dev, _), b in by[3].items():
        inh = l12.get((d, c), l0.get(d))
        if inh is not None and b != inh:
            kept3[(d, c, dev)] = b
            out[(d, c, "default", dev, "default", 3)] = b
    for (d, _, c, _, dev, rtt), b in by[4].items():
        inh = kept3.get((d, c, dev), l12.get((d, c), l0.get(d)))
        if inh is not None and b != inh:
            out[(d, c, "default", dev, rtt, 4)] = b
    l5 = {(k[0], k[2], k[3]): v for k, v in by[5].items()}
    out.update({(d, c, dom, "default", "default", 5): b for (d, c, dom), b in l5.items()})
    kept6 = {}
    for (d, _, c, dom, dev, _), b in by[6].items():
        inh = l5.get((d, c, dom))
        if inh is not None and b != inh:
            kept6[(d, c, dom, dev)] = b
            out[(d, c, dom, dev, "default", 6)] = b
    for (d, _, c, dom, dev, rtt), b in by[7].items():
        inh = kept6.get((d, c, dom, dev), l5.get((d, c, dom)))
        if inh is not None and b != inh:
            out[(d, c, dom, dev, rtt, 7)] = b
    return out


@pytest.mark.parametrize("days_smoothing", [1, 7])
def test_consolidation_equals_the_literal_chain(spark, data_root, days_smoothing):
    d = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(d):
        pytest.skip("sf0.01 is missing")
    study = Study(spark, d, q.SAMPLE_WINDOW)
    strings = study.config_strings(days_smoothing, q.SAMPLE_CONFIG, q.SAMPLE_BIDDER_COUNT)
    continents = {r.geo_country: r.geo_continent for r in study.lookup("continents").collect()}
    want = literal_chain(strings.collect(), continents)
    got = {
        (r.date, r.country_code, r.domain, r.device_category, r.rtt_category, r.config_level): ",".join(r.bidders)
        for r in cons.consolidate_configs(strings, study.lookup("continents")).collect()
    }
    assert got == want
