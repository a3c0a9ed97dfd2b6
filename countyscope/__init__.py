"""Spark jobs over long-form county indicator tables.

The package reads county-level indicator data (one row per place and
indicator code), cleans its dirty text, rolls counties up to states,
compares two periods and ranks the states that changed most. Everything is
expressed with built-in DataFrame and Spark SQL operations.
"""
