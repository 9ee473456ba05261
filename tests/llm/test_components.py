from loanlens.llm.components import connected_components


def test_chain_star_and_loop(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *((7, i) for i in range(8, 40)), (3, 3), (None, 4), (2, 1), (1, 2)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}, 1: 1, 2: 1}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
