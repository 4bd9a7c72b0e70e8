"""Spark jobs for a monthly US-state electricity panel.

Cleaning of plant-level generation lines and retail prices, monthly panels with
interpolated population, trend and mix reports, a four-target linear price model,
bulk and streaming what-if scoring with a similar-month search.
"""
