"""Main content extraction and boilerplate removal for web pages.

``tree`` parses HTML into elements, ``counts`` and ``density`` compute their statistics, ``furniture`` detects
boilerplate, and ``extraction`` selects the main content from the remaining elements on Spark.
"""
