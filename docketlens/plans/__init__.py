"""Compositions of operators: selection resolution, dashboard panels and the
whole fetch-to-table chain."""
