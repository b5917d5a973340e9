from cardwatch.operators.distribution_distance import ks_distances


def distance(own, known):
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(own, x) - share(known, x)) for x in [*own, *known])


def test_distances_equal_brute_force(spark):
    known = [float(i % 97) for i in range(1000)] + [5.0] * 400
    groups = {1: [3.0, 4.0], 2: [5.0] * 50, 3: [-1.0, 200.0, 5.0], 4: [float(i) / 3 for i in range(300)]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [(1, None), (1, float("nan"))], "g long, v double")
    reference = spark.createDataFrame([(v,) for v in [*known, None, float("nan")]], "v double")
    rows = {r.g: r for r in ks_distances(df, reference, ["v"], "g").collect()}
    for g, values in groups.items():
        assert (rows[g].n_batch, rows[g].n_history) == (len(values), len(known))
        assert abs(rows[g].distance - distance(values, known)) < 1e-12, g
    small = ks_distances(df.where("g = 1"), spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double"), ["v"], "g").first()
    assert small.distance == 0.5


def test_no_reference_values_give_no_distance(spark):
    df = spark.createDataFrame([(1, 2.0)], "g long, v double")
    row = ks_distances(df, df.limit(0), ["v"], "g").first()
    assert (row.n_batch, row.n_history, row.distance) == (1, 0, None)
    assert ks_distances(df.limit(0), df, ["v"], "g").collect() == []


def test_both_zeros_and_infinite_values_are_ordinary_values(spark):
    inf = float("inf")
    known = [-1.0] * 10 + [0.0] * 50 + [-0.0] * 50 + [2.0] * 10 + [inf, -inf]
    own = [-0.0, 0.0, inf, 1.0]
    df = spark.createDataFrame([(1, v) for v in own], "g long, v double")
    row = ks_distances(df, spark.createDataFrame([(v,) for v in known], "v double"), ["v"], "g").first()
    assert abs(row.distance - distance(own, known)) < 1e-12
