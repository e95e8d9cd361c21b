"""The 25 published indicators and three survey jobs over a person table.

Each function takes source DataFrames and returns one row per scope ('BR'
and each state) and, where the indicator has them, per cut and year.
"""
