from tests import builders as build
from tests.builders import line, product, make_shop
from tests.support import rows
from tillwise.operators import catalog
from tillwise.operators.sales import aggregate_sales_by_product
from tillwise.schema import PRODUCTS


def test_products_share_sales_metrics_only_on_exact_name_match(spark):
    products = [
        product(1, name="Lamp"),
        product(2, name="Lamp"),
        product(3, name="Lamp"),
        product(4, name="Lamp "),
    ]
    lines = [
        line(1, quantity=2, unit_price=10),
        line(2, product_id=2, quantity=3, unit_price=20),
    ]
    shop = make_shop(spark, products=products, lines=lines)
    product_sales = aggregate_sales_by_product(shop)
    metrics = rows(
        catalog.catalog_with_sales(shop.products, product_sales).drop(
            "product_name", "category", "lifecycle"
        )
    )
    assert metrics == [
        (1, 5, 30, 15.0, 80),
        (2, 5, 30, 15.0, 80),
        (3, 5, 30, 15.0, 80),
        (4, 0, 0, None, 0),
    ]
    assert rows(catalog.product_sales_stats(product_sales, key="product_id")) == [
        (1, 2, 10, 10.0, 20),
        (2, 3, 20, 20.0, 60),
    ]
    by_id_df = catalog.catalog_with_sales(
        shop.products, product_sales, key="product_id"
    )
    assert rows(by_id_df, "product_id", "units") == [(1, 2), (2, 3), (3, 0), (4, 0)]


def test_lifecycle_reasons_at_threshold_boundaries(spark):
    cases = [
        ("Viral", 1001, "1", "Alto volume"),
        ("Viral", 1000, "50000.01", "Alto faturamento"),
        ("Viral", 1000, "50000", "Tendência crescente"),
        ("Stable", 501, "1", "Volume consistente"),
        ("Stable", 500, "20000.01", "Faturamento estável"),
        ("Stable", 500, "20000", "Desempenho previsível"),
        ("Obsolete", 99, "1", "Baixo volume"),
        ("Obsolete", 100, "1", "Vendas em declínio"),
        ("viral", 5000, "1", "Vendas em declínio"),
    ]
    shop = make_shop(
        spark,
        products=[product(key, lifecycle=case[0]) for key, case in enumerate(cases)],
        lines=[
            line(key, product_id=key, quantity=case[1], unit_price=case[2])
            for key, case in enumerate(cases)
        ],
    )
    reasons = catalog.lifecycle_reasons(shop.products, aggregate_sales_by_product(shop))
    assert rows(reasons, "product_id", "reason") == [
        (key, case[3]) for key, case in enumerate(cases)
    ]


def test_stage_filter_includes_sales_of_same_name_products_in_other_stages(spark):
    shop = make_shop(
        spark,
        products=[product(1, name="Lamp"), product(2, name="Lamp", lifecycle="Viral")],
    )
    viral_df = catalog.lifecycle_reasons(
        shop.products, aggregate_sales_by_product(shop), "Viral"
    )
    assert rows(viral_df, "product_id", "units") == [(2, 1)]


def test_top_products_and_top_products_by_volume_break_ties_in_opposite_order(spark):
    products = [
        product(1, name="A"),
        product(2, name="B"),
        product(3, name="B", lifecycle="Viral"),
    ]
    shop = make_shop(spark, products=products, lines=[line(1), line(2, product_id=2)])
    assert rows(
        catalog.top_products(shop.products, aggregate_sales_by_product(shop), k=1)
    ) == [("B", 1, 1, "Viral")]
    assert rows(catalog.top_volume(aggregate_sales_by_product(shop), k=1)) == [
        ("A", 1, 1)
    ]


def test_product_missing_from_catalog_has_unknown_lifecycle(spark):
    result_df = catalog.with_lifecycle(
        spark.sql("SELECT 'Gone' AS product_name"), make_shop(spark).products
    )
    assert rows(result_df) == [("Gone", "Desconhecido")]


def test_unrecognized_stages_count_only_in_denominator(spark):
    products = build.make_df(
        spark, PRODUCTS, [product(1), product(2, lifecycle="viral")]
    )
    assert rows(catalog.lifecycle_distribution(products)) == [
        ("Obsolete", 0, 0.0),
        ("Stable", 1, 50.0),
        ("Viral", 0, 0.0),
    ]


def test_lists_all_products_in_code_point_order(spark):
    names = ["\U0001f600", "～", "b", "B", "B"]
    products = build.make_df(
        spark,
        PRODUCTS,
        [product(key, name=name, lifecycle=name) for key, name in enumerate(names)],
    )
    assert rows(catalog.list_products_by_stage(products), "place", "product_id") == [
        (1, 3),
        (2, 4),
        (3, 2),
        (4, 1),
        (5, 0),
    ]
