"""Near-duplicates, benchmark leaks, neighbours, shards and tool calls against brute force, on made-up rows."""

from __future__ import annotations

import itertools
import json
from collections import Counter

import numpy as np

from freqboard.llm.components import connected_components
from freqboard.llm.curve_shards import curve_shards, dimension_cell, hilbert_index
from freqboard.llm.decontamination import benchmark_leaks
from freqboard.llm.near_duplicates import cells_between_groups, near_duplicates
from freqboard.llm.neighbours import cosines, nearest_neighbours
from freqboard.llm.tool_calls import formatted_messages

DOCS = "doc_id bigint, text string, component_id string"


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(min(len(words), 1), len(words) - 4))}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(2)
    words = [f"w{i}" for i in range(500)]
    base = [list(random.choice(words, 80)) for _ in range(6)]
    texts = {}
    for i in range(240):
        text = list(base[i % 6])
        for at in random.choice(80, random.integers(0, 5), replace=False):
            text[at] = str(random.choice(words))
        texts[i] = " ".join(text)
    texts |= {300: None, 301: "", 302: " \n", 303: "Two  words", 304: "two words", 305: "word " * 30_000, 306: texts[0].upper()}
    sets = {i: _shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(texts, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "w1 w2", "x")], DOCS)
    for block_rows in (512, 8):
        found = near_duplicates(rows, block_rows=block_rows).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
            i: (len(sets[i]), find(i), find(i) == i) for i in texts
        }
    assert len(found) == len(texts) + 1 and near_duplicates(rows.limit(0)).count() == 0


def test_long_posting_lists_meet_across_groups(spark):
    team = {i: 0 if i < 60 else 60 if i < 90 else i - i % 3 for i in range(150)}
    postings = spark.createDataFrame([(i, 7, 150) for i in team] + [(1, 8, 2), (70, 8, 2)], "rep long, token long, members long")
    groups = spark.createDataFrame([(i, t) for i, t in team.items() if i < 140], "node long, component long")
    team |= {i: i for i in range(140, 150)}
    cells: dict[int, set] = {}
    for row in cells_between_groups(postings, groups, 16).collect():
        cells.setdefault(row.cell, set()).add(row.rep)
    met = {pair for members in cells.values() for pair in itertools.combinations(sorted(members), 2)}
    assert all(pair in met for pair in itertools.combinations(team, 2) if team[pair[0]] != team[pair[1]])
    assert max(map(len, cells.values())) < 80
    one_group = groups.withColumn("component", groups.node * 0).where("node < 140")
    assert cells_between_groups(postings.where("rep < 140"), one_group, 16).count() == 0


def test_benchmark_leaks(spark):
    items = [(1, " ".join(f"q{i}" for i in range(30))), (2, "short item"), (3, None), (4, ""), (5, "A b c d e f g h i j")]
    inside = items[0][1]
    docs = [
        (1, f"before it {inside} and after", None), (2, inside.replace("q29", "other"), None), (3, "q1 q2 q3 q4 q5 q6", None),
        (4, "a SHORT  Item here", None), (5, None, None), (6, "", None), (7, "x " * 30_000 + "a B c d e f g h i j", None),
        (8, "q3 q1 q7 clean text of its own", None), (None, inside, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(1, 1, 2), (2, 1, 0), (4, 2, 1), (7, 5, 30_000)}
    assert benchmark_leaks(spark.createDataFrame(docs, DOCS), benchmark.limit(0)).count() == 0


def test_benchmark_leaks_equal_brute_force(spark):
    """Made-up passages with words changed, cut off, added or moved."""
    def runs(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def best(text, item):
        found, wanted = 0.0, runs(item)
        for start in range(1 - len(item), len(text)):
            window = runs(text[max(start, 0) : start + len(item)])
            found = max(found, (window & wanted).total() / (window | wanted).total())
        return found

    random = np.random.default_rng(5)
    items = [[f"i{k}w{random.integers(400)}" for _ in range(size)] for k, size in enumerate((15, 38, 39, 59, 39, 6))]
    items[4][10:30] = ["again"] * 20
    texts = []
    for item in items:
        size = len(item)
        for changed in range(size // 6 + 2):
            new = [f"n{i}" for i in range(changed)]
            around = [f"a{i}" for i in range(30)]
            for passage in (new + item[changed:], item[: size - changed] + new, item[changed:], item[: size - changed],
                            item[: size // 2] + new + item[size // 2 :], item[size // 2 :] + item[: size // 2 - changed]):
                texts += [around + passage + around, passage, around + passage, passage + around]
    table = spark.createDataFrame([(i, " ".join(text), "x") for i, text in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    wanted = {(i, k): best(text, item) for i, text in enumerate(texts) for k, item in enumerate(items) if set(item) & set(text)}
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(table, benchmark).collect()}
    assert found == {pair: similarity for pair, similarity in wanted.items() if similarity >= 0.75}


def test_neighbours_recall_ties_and_odd_vectors(spark):
    random = np.random.default_rng(4)
    values = random.standard_normal((800, 32)) + 3 * random.standard_normal((8, 32))[np.arange(800) % 8]
    values[100:130] = values[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [1.0] * 3), (905, [float("inf")] * 32)]
    table = spark.createDataFrame(rows + [(*r, "x") for r in odd], "vec_id long, embedding array<double>, score string")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"))
    got: dict[int, list] = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for query in range(0, 800, 20):
        score = cosines(values[query], values)
        score[query] = -2
        hits += len(set(np.lexsort((np.arange(800), -score))[:5].tolist()) & set(got[query]))
    assert hits >= 0.9 * 5 * 40 and got[0] == [100, 101, 102, 103, 104] and set(got) == set(range(0, 800, 20))
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_curve_and_shards(spark):
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    place = hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()
    rows = [(i, None if i % 50 == 0 else f"s{i % 7}", float(i % 13) if i % 3 else float("nan"), "x") for i in range(1003)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size double, before string").drop("before")
    found = curve_shards(table, ["source", "size"], ["doc_id"]).toPandas()
    counts = found.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(found) == 1003 and list(counts.index) == list(range(8)) and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] + 1 == counts["count"]).all() and (counts["nunique"] == counts["count"]).all()
    assert curve_shards(table.limit(0), ["source", "size"], ["doc_id"]).count() == 0


def test_tool_calls(spark):
    """Made-up chat turns."""
    def call(name, after=(), arguments='{"q": "x", "a": {"d": 1, "c": 2}}', tool="find"):
        return (name, tool, arguments, list(after))

    rows = [
        (1, 0, "user", "go", None, None), (1, 1, "assistant", "ok", None, [call("b", ["a"]), call("a"), call("c", ["b", "gone"])]),
        (1, 2, "tool", "found", "a", None), (1, 3, "tool", "lost", "none", None),
        (2, 0, "assistant", None, None, [call("x", ["y"]), call("y", ["x"])]),
        (2, 1, None, None, None, [call("z", (), "[1]"), call("v", (), '{"q": 1, "more": 2}'), call("u", (), "{}", "other"), call("t", (), "{}")]),
    ]
    schema = ("conv_id long, turn long, role string, text string, call_id string, "
              "calls array<struct<id:string,name:string,arguments:string,after:array<string>>>")
    tools = spark.createDataFrame(
        [("find", [("q", "string", True), ("a", "object", False)])],
        "name string, parameters array<struct<name:string,kind:string,required:boolean>>",
    )
    messages = spark.createDataFrame(rows, schema)
    found = formatted_messages(messages, tools).collect()
    by_call = {r.call_id: r for r in found if r.step != -1}
    assert [by_call[i].step for i in "abcxy"] == [0, 1, 2, None, None]
    assert by_call["a"].message == '{"arguments":{"a":{"c":2,"d":1},"q":"x"},"id":"a","name":"find","result":"found","role":"call"}'
    faults = {i: by_call[i].faults for i in "axzvut"}
    assert faults == {"a": [], "x": ["circular"], "z": ["arguments are no object"], "v": ["unknown more", "wrong type q"],
                      "u": ["unknown tool"], "t": ["missing q"]}
    assert [r.faults for r in found if r.call_id == "none"] == [["no call"]] and len(found) == 5 + 9
    assert formatted_messages(messages.limit(0), tools).count() == 0


def test_repeated_and_missing_call_ids(spark):
    """Made-up chat turns that use the id ``a`` again, repeat a row and leave ids out."""
    def call(name, text, after=()):
        return (name, "find", f'{{"q":"{text}"}}', list(after))

    again = (2, 1, "assistant", None, None, [call("r", "twice")])
    rows = [
        (1, 1, "assistant", None, None, [call("a", "one")]), (1, 2, "tool", "first", "a", None), (1, 3, "tool", "more", "a", None),
        (1, 4, "assistant", None, None, [call("a", "two", ["a"]), call("b", "three", ["a"]), call(None, "four"), call(None, "five")]),
        (1, 5, "tool", "second", "a", None), (1, 0, "tool", "early", "a", None), again, again, (2, 2, "tool", "once", "r", None),
        (3, None, "assistant", None, None, [call("n", "no turn")]), (None, 1, "assistant", None, None, [call("n", "no conversation")]),
    ]
    schema = ("conv_id long, turn long, role string, text string, call_id string, "
              "calls array<struct<id:string,name:string,arguments:string,after:array<string>>>")
    tools = spark.createDataFrame(
        [("find", [("q", "string", True)])], "name string, parameters array<struct<name:string,kind:string,required:boolean>>"
    )
    found = [(r.step, r.faults, json.loads(r.message)) for r in formatted_messages(spark.createDataFrame(rows, schema), tools).collect()]
    calls = [(m["arguments"]["q"], step, faults, m.get("result")) for step, faults, m in found if m["role"] == "call"]
    assert sorted(calls, key=str) == sorted([
        ("one", 0, [], "first"), ("two", 0, ["repeated id"], "second"), ("three", 1, [], None), ("four", 0, ["missing id"], None),
        ("five", 0, ["missing id"], None), ("twice", 0, [], None), ("twice", 0, ["repeated id"], "once"),
        ("no turn", 0, [], None), ("no conversation", 0, [], None),
    ], key=str)
    assert sorted((m["content"], faults) for _, faults, m in found if m["role"] == "tool") == [
        ("early", ["no call"]), ("more", ["surplus result"])
    ]
    assert sum(m["role"] == "assistant" for _, _, m in found) == 6


def test_order_of_random_calls_equals_plain_search(spark):
    """Made-up turns of calls that wait for others of any turn, in circles too."""
    random = np.random.default_rng(8)
    made = {}
    for i in range(60):
        made[f"c{i}"] = (i // 8, {f"c{j}" for j in random.integers(0, 60, random.integers(0, 3))} - {f"c{i}"})
    schema = ("conv_id long, turn long, role string, text string, call_id string, "
              "calls array<struct<id:string,name:string,arguments:string,after:array<string>>>")
    rows = [(1, turn, "assistant", None, None, [(i, "find", "{}", sorted(after)) for i, (t, after) in made.items() if t == turn])
            for turn in range(8)]
    tools = spark.createDataFrame([("find", [])], "name string, parameters array<struct<name:string,kind:string,required:boolean>>")

    def step(i, waiting=()):
        """None for a call in a circle of its turn, or behind one."""
        if i in waiting:
            return None
        before = [step(j, (*waiting, i)) for j in made[i][1] if made[j][0] == made[i][0]]
        return None if None in before else 1 + max(before, default=-1)

    found = {r.call_id: (r.step, r.faults) for r in formatted_messages(spark.createDataFrame(rows, schema), tools).collect() if r.call_id}
    for i, (turn, after) in made.items():
        faults = ["circular"] * (step(i) is None) + ["later turn"] * any(made[j][0] > turn for j in after)
        assert found[i] == (step(i), faults)


def test_strings_with_a_long_common_beginning_get_cells_in_order(spark):
    names = [f"https://example.org/archive/{i:03d}" for i in range(40)]
    rows = [(name, float(i % 7), i, i) for i, name in enumerate(names) for _ in range(1 + 200 * (i == 20))]
    df = spark.createDataFrame([*rows, (None, float("nan"), 0, 0), ("", None, 0, 0)], "url string, n double, task int, before int")
    cells = {r.url: r.cell for r in df.select("url", dimension_cell(df, "url", 6).alias("cell")).distinct().collect()}
    assert cells[None] == 0 and 1 <= cells[""] <= cells[names[0]] and max(cells.values()) < 64
    assert cells[names[19]] <= cells[names[20]] < cells[names[21]]
    assert [cells[name] for name in names] == sorted(cells[name] for name in names)
    even = df.where("url <> ''").dropDuplicates(["url"])
    assert even.select(dimension_cell(even, "url", 6)).distinct().count() == 40
    shards = curve_shards(df, ["url", "n"], ["task"], 4)
    assert {"task", "before"} <= set(shards.columns)
    counts = [row["count"] for row in shards.groupBy("shard").count().collect()]
    assert sum(counts) == df.count() and max(counts) - min(counts) <= 1
