"""Stage chains and the reports built on them.

``chain`` wires the operators into the listing and sold chains as lazy
DataFrames; ``queries`` exposes one function per report or table, each taking
a SparkSession and the folder holding the landed tables; ``jobs`` runs the
stages that write their output.
"""
