"""Looking at the physical plans of a job's steps."""

import re

from pyspark.sql.classic.dataframe import DataFrame

_SHUFFLE_JOINS = ("SortMergeJoin", "ShuffledHashJoin")


def capture_actions(monkeypatch, describe):
    """A list that gains ``describe(frame)`` for every frame that is pinned, fetched or written from now on."""
    recorded = []

    def recording(action):
        def record_and_run(frame):
            recorded.append(describe(frame))
            return action(frame)

        return record_and_run

    for action in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(DataFrame, action, recording(getattr(DataFrame, action)))
    monkeypatch.setattr(DataFrame, "write", property(recording(DataFrame.write.fget)))
    return recorded


def _get_children(node):
    children = node.children()
    return [children.apply(index) for index in range(children.size())]


def _is_shuffle_output(node):
    return (
        _is_shuffle_output(node.child())
        if node.nodeName() == "Sort"
        else node.nodeName() == "Exchange"
    )


def _find_unsplittable_joins(node, is_relied_on):
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _find_unsplittable_joins(node.initialPlan(), is_relied_on)
        return
    children = _get_children(node)
    needs = node.requiredChildDistribution()
    if name in _SHUFFLE_JOINS and (
        is_relied_on or not all(map(_is_shuffle_output, children))
    ):
        yield ", ".join(
            dict.fromkeys(re.findall(r"(\w+)#", node.leftKeys().toString()))
        )
    for index, child in enumerate(children):
        relies = (
            is_relied_on or needs.apply(index).toString() != "UnspecifiedDistribution"
        )
        yield from _find_unsplittable_joins(
            child, relies and not name.endswith("Exchange")
        )


def unsplittable_joins(frame):
    """The keys of each shuffle join that adaptive execution would not split, however skewed it were.

    It splits one only if both sides come straight from a shuffle and no later step reuses the partitioning.
    """
    return list(
        _find_unsplittable_joins(
            frame._jdf.queryExecution().executedPlan(), is_relied_on=False
        )
    )
