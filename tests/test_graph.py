"""Flow graph shares, colours, labels and the JSON document."""

from __future__ import annotations

from comparing import as_set

from segmentflow.operators import graph

VS = "Value Segment"
FLOWS = [
    ("Loyals", "Casual", 437),
    ("Loyals", "Current Segment", 29),
    ("Loyals", "Getting to grips", 4),
    ("Loyals", "Superstars", 70),
    ("Loyals", "Unconvinced", 60),
    ("Loyals", "Up and coming", 400),
    ("Superstars", "Casual", 15),
    ("Superstars", "Current Segment", 1),
    ("Superstars", "Loyals", 244),
]


def flows(spark):
    return spark.createDataFrame(
        [(VS, b, a, n) for (b, a, n) in FLOWS],
        "segment_type string, before_segment string, after_segment string, sum_users long",
    )


def test_edges_floor_and_hide(spark):
    got = {(r.before_segment, r.after_segment): (r.value, r.visible, r.label, r.color)
           for r in graph.edges(flows(spark)).collect()}
    assert got == {
        ("Loyals", "Casual"): (43, True, "43%", "green"),
        ("Loyals", "Current Segment"): (2, False, "2%", "green"),
        ("Loyals", "Getting to grips"): (0, False, "0%", "green"),
        ("Loyals", "Superstars"): (7, True, "7%", "green"),
        ("Loyals", "Unconvinced"): (6, True, "6%", "green"),
        ("Loyals", "Up and coming"): (40, True, "40%", "green"),
        ("Superstars", "Casual"): (5, False, "5%", "lightgreen"),
        ("Superstars", "Current Segment"): (0, False, "0%", "lightgreen"),
        ("Superstars", "Loyals"): (93, True, "93%", "lightgreen"),
    }


def test_nodes(spark):
    got = as_set(graph.nodes(flows(spark)), ["id", "color", "weight", "pct", "label"])
    assert got == [
        ("Loyals", "green", 1000, 79, "Loyals\n1000 events\n79% of customers"),
        ("Superstars", "lightgreen", 260, 20, "Superstars\n260 events\n20% of customers"),
    ]


def test_summary_and_unknown_colour(spark):
    df = flows(spark).unionByName(
        spark.createDataFrame([(VS, None, "Loyals", 10)], "segment_type string, before_segment string, "
                              "after_segment string, sum_users long")
    )
    nodes = graph.nodes(df)
    assert {r.id: r.color for r in nodes.collect()}[None] == "lightgrey"
    s = graph.summary(nodes, graph.edges(df)).collect()[0]
    assert (s.total, s.nodes, s.edges, s.hidden_edges) == (1000 + 260 + 10, 3, 10, 4)


def test_document_sorted(spark):
    f = flows(spark)
    doc = graph.document(graph.nodes(f), graph.edges(f)).collect()[0]
    assert [n.id for n in doc.nodes] == ["Loyals", "Superstars"]
    assert [(e["from"], e["to"]) for e in doc.edges] == sorted((b, a) for (b, a, _) in FLOWS)
