"""Reports implemented as DataFrame transformations.

An argument named ``events`` is the output of :func:`shoptrail.operators.enrich.enrich_timestamped`, unless the function
states that event time is not used.
"""
