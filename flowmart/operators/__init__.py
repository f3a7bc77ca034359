"""Operators built from Spark DataFrame transformations.

* ``cleaning``: typing and filling of flow records, quality and duplicate audits.
* ``quality``: checks of declared keys, rules, references and type bounds.
* ``changes``: defaults, dense serial ids, conflict-skipping inserts, updates, deletes, stock moves.
* ``orders``: placing orders all or nothing, or one by one in rounds.
* ``ledger``: the per-product stock ledger with parallel bound rounds.
* ``sketches``: heavy hitters, distinct counts and quantiles in bounded memory.
"""
