"""Message patterns against a plain recursive version."""

import random
from collections import Counter, defaultdict

import pytest

from tests import model
from topicflow.plans import logs, templates


def plain_templates(messages, least=10):
    groups = defaultdict(list)
    for m in messages:
        tokens = [t for t in model.tokens(m) if t]
        groups[len(tokens)].append(tokens)
    out = Counter()

    def split(group, at, pattern):
        if at == len(group[0]):
            places = ",".join(str(i) for i, t in enumerate(pattern, 1) if t is None)
            out[" ".join("<*>" if t is None else t for t in pattern), places] += len(group)
            return
        counts = Counter(t[at] for t in group)
        parts = defaultdict(list)
        for t in group:
            n = counts[t[at]]
            parts[t[at] if n == len(group) or n >= least and n >= 0.05 * len(group) else None].append(t)
        for token, part in parts.items():
            split(part, at + 1, [*pattern, token])

    for group in groups.values():
        split(group, 0, [])
    return out


@pytest.mark.parametrize("task_messages", [10_000, 15])
def test_templates_of_made_up_messages(spark, task_messages):
    r = random.Random(5)
    made = [f"user {r.randrange(99)} logged {r.choice(['in', 'out'])}" for _ in range(150)]
    made += [f"<*> {r.randrange(5)}  \t{r.randrange(300)}" for _ in range(120)] + ["same words"] * 40 + ["one", "é 中", "a b c d e f"]
    df = spark.createDataFrame([(m,) for m in made], "message string").repartition(3)
    got = {(x.pattern, x.places): x.records for x in templates.templates_of(df, task_messages=task_messages).collect()}
    assert got == plain_templates(made)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_templates_of_log_messages(spark, data_root, folder):
    from topicflow.functions.text import not_blank

    decoded = logs.decode_log_records(spark, f"{data_root}/{folder}").where(~logs.F.col("bad")).where(not_blank("message"))
    got = templates.message_templates(spark, f"{data_root}/{folder}").collect()
    want = plain_templates([r.message for r in decoded.select("message").collect()])
    assert len(got) == len(want) and {(x.pattern, x.places): x.records for x in got} == want
