"""Reply trees against walking every branch one by one."""

import numpy as np

from bagwatch.llm.conversations import format_conversations, read_loss, read_turns, reply_paths

SCHEMA = "tree long, id long, parent long, score double, role string, text string, depth string"


def trees():
    """Made-up trees: long and branching ones, one without a number, unknown parents and control strings as text."""
    random = np.random.default_rng(8)
    rows = []
    for tree in [None, *range(8)]:
        for i in range(1, int(random.integers(2, 25))):
            parent = int(random.integers(0, i)) if i > 1 and tree != 3 else i - 1
            score = None if random.random() < 0.2 else float(random.integers(0, 4))
            text = random.choice(["<|im_end|>", "a\\b <|", "", "plain\ntext", "none"])
            rows.append((tree, i, parent or None, score, ["user", "assistant"][i % 2], None if text == "none" else str(text), "x"))
    return [*rows, (9, 1, 55, 1.0, "user", "alone", "x"), (10, 1, 2, 1.0, "user", "circle", "x"), (10, 2, 1, 1.0, "assistant", "circle", "x")]


def walk(rows, best):
    """Per tree the best paths, root first."""
    found = {}
    for tree in {r[0] for r in rows}:
        nodes = {r[1]: r for r in rows if r[0] == tree}
        paths = []
        for leaf in nodes.keys() - {r[2] for r in nodes.values()}:
            path = [leaf]
            while nodes[path[-1]][2] in nodes:
                path.append(nodes[path[-1]][2])
            paths.append((-sum(nodes[i][3] or 0.0 for i in path) / len(path), leaf, path[::-1]))
        found |= {(tree, leaf): path for _, leaf, path in sorted(paths)[:best]}
    return found


def test_paths_and_texts(spark):
    rows = trees()
    table = spark.createDataFrame(rows, SCHEMA)
    for best in (1, 3):
        expected = walk(rows, best)
        paths = {}
        for r in reply_paths(table.drop("depth"), best).collect():
            paths.setdefault((r.tree, r.path), []).append((-r.depth, r.id))
        assert {key: [i for _, i in sorted(path)] for key, path in paths.items()} == expected
        done = format_conversations(table, best)
        done = done.select("tree", "path", read_turns(done.formatted).alias("turns"), read_loss(done.formatted, done.loss_spans).alias("loss"))
        said = {(r[0], r[1]): (r[4], r[5] or "") for r in rows}
        found = {(r.tree, r.path): r for r in done.collect()}
        assert {key: [tuple(t) for t in r.turns] for key, r in found.items()} == {
            (tree, leaf): [said[tree, i] for i in path] for (tree, leaf), path in expected.items()
        }
        if best == 1:
            for (tree, leaf), path in expected.items():
                assert found[tree, leaf].loss == "".join(said[tree, i][1] for i in path if said[tree, i][0] == "assistant")


def test_no_messages(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
