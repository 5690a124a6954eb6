"""Reusable DataFrame transformations for building the data mart.

Functions named ``with_...`` preserve their input rows and add columns. Those that need a buyer's
purchase history read it from the unfiltered ``order_lines`` table, because non-reportable sales
still count as history.
"""
