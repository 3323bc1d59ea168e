"""Library jobs by name, for tests that run them over the test tables."""

from starmart.plans.models import arrest_model, forecast, zones
from starmart.plans.records import current, revisions
from starmart.plans.reports import feed_reports, star_reports
from starmart.plans.sketches import estimates
from starmart.plans.spatial import geo, repeats, series
from starmart.plans.warehouse import dimensions, exports, loads

MODULES = [dimensions, loads, exports, star_reports, feed_reports, current, revisions, estimates, geo, repeats, series, zones, arrest_model, forecast]


def job(name: str):
    for module in MODULES:
        f = getattr(module, name, None)
        if callable(f):
            return f
    raise KeyError(name)
