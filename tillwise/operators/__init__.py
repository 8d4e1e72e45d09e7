"""Analytics operators: DataFrame transformations with thresholds configurable through keyword arguments.

Inputs are named by grain (see ``tillwise.operators.sales``): ``sales`` has one row per sold line item,
``sold_orders`` one per order and ``sold_products`` one per product.
"""
