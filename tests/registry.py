"""Plan jobs by name, looked up in the plan modules."""

from tradelens.plans import basket, bilateral, build, competitiveness, overview, reconciliation, technology, world_trade

MODULES = [basket, bilateral, build, competitiveness, overview, reconciliation, technology, world_trade]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None
