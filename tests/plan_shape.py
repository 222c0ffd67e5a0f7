"""Find plan shapes that do not scale in a DataFrame's physical plan.

* Python evaluation (row or Arrow UDFs, pandas maps).
* A Cartesian product or nested-loop join.
* A window without ``partitionBy`` (one task) whose input is not first
  reduced by an aggregate or a limit.
"""

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
REDUCED = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "GlobalLimit",
           "CollectLimit", "LocalTableScan", "Range")


def _children(node):
    kids = node.children()
    out = [kids.apply(i) for i in range(kids.size())]
    if node.nodeName() == "AdaptiveSparkPlan":
        out = [node.initialPlan()]
    if node.nodeName() in ("ShuffleQueryStage", "BroadcastQueryStage", "TableCacheQueryStage"):
        out = [node.plan()]
    return out


def _walk(node):
    yield node
    for c in _children(node):
        yield from _walk(c)


def _reads_reduced_input(window) -> bool:
    stack = _children(window)
    while stack:
        n = stack.pop()
        name = n.nodeName()
        if any(name.startswith(r) for r in REDUCED):
            continue
        if name.startswith("Scan") and "ExistingRDD" not in name:
            return False
        stack.extend(_children(n))
    return True


def plan_problems(df) -> list[str]:
    """Descriptions of the non-scaling shapes found; empty when there are none."""
    found = []
    for node in _walk(df._jdf.queryExecution().executedPlan()):
        n = node.nodeName()
        if n.startswith(PYTHON_NODES):
            found.append(f"Python node {n}")
        if n.startswith(PAIR_NODES):
            found.append(n)
        if n == "Window" and node.partitionSpec().size() == 0 and not _reads_reduced_input(node):
            found.append("unpartitioned window over a scan")
    return found
