import numpy as np

from tillroll.operators import recommend
from tillroll.operators.best_products import best_products, top_products
from tillroll.plans.models import Models


def test_search_by_length_equals_scoring_all_pairs():
    rng = np.random.default_rng(7)
    products = (rng.gamma(0.5, size=(5000, 10)) * rng.gamma(0.3, size=(5000, 1))).astype(np.float32)
    products[10:20] = products[0]
    products = products[np.argsort(-np.linalg.norm(products.astype(float), axis=1), kind="stable")]
    users = np.concatenate([rng.gamma(0.5, size=(300, 10)), np.zeros((2, 10)), np.eye(10)]).astype(np.float32)
    scores, places, compared = best_products(users, products, 3)
    every = users.astype(float) @ products.astype(float).T
    assert np.allclose(scores, -np.sort(-every, axis=1)[:, :3])
    assert np.allclose(np.take_along_axis(every, places, axis=1), scores)
    assert all(len(set(p)) == 3 for p in places) and compared[:300].mean() < 0.2 * len(products)
    few = best_products(users, products[:2], 3)[1]
    assert (few[:, 2] == -1).all() and (np.sort(few[:, :2], axis=1) == [0, 1]).all()


def test_recommendations_equal_those_of_all_pairs(spark, sf001):
    freq = recommend.known_interactions(recommend.purchase_frequency(Models(spark, sf001).stg_sales))
    dense, _, _ = recommend.with_dense_ids(freq)
    model = recommend.als_fit(dense)
    found = {r.CustomerID: r for r in top_products(model, 3).collect()}
    plain = {r.CustomerID: r for r in top_products(model, 3, max_products=0).collect()}  # Spark's own search
    assert found.keys() == plain.keys()
    for user, row in found.items():
        assert np.allclose([p.rating for p in row.recommendations], [p.rating for p in plain[user].recommendations], atol=1e-5)
    some = spark.createDataFrame([(i,) for i in (0, 1, 1, 10**9)], "CustomerID int")
    assert {r.CustomerID: r.recommendations for r in top_products(model, 3, some).collect()} == {i: found[i].recommendations for i in (0, 1)}
    share = sum(r.compared for r in found.values()) / (len(found) * model.itemFactors.count())
    print("share of pairs scored:", share)
    assert 0 < share <= 1
