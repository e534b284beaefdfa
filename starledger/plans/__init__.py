"""Queries and jobs.

* ``star``            - the source A star: six dimensions and the fact.
* ``views``           - sales view, star view, dashboard slice, filter options.
* ``reports``         - revenue breakdowns, rankings and headline KPIs.
* ``forecast``        - monthly series, fits and forecasts.
* ``unify``           - the back office's fact and the unified star.
* ``quality``         - data-quality reports of the star build.
* ``jobs``            - refresh, snapshot, merge, staging, report, dashboard.
* ``warehouse_views`` - analysis over a loaded warehouse.
* ``sql``             - reference SQL used by the tests.
"""
