"""Physical plans: hot paths stay in the JVM and filters reach the scans."""

from matchguard.plans import collector


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_participants_read_only_needed_fields(spark, small_dir):
    plan = _plan(collector.match_participants(spark, small_dir))
    assert "EvalPython" not in plan
    assert "mapName" not in plan.split("ReadSchema:")[1].split("\n")[0]


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))
