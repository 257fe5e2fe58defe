"""DataFrame transformations that implement the job logic.

Main pipeline, in order: ``sheets``, ``checks``, ``vocabulary``, ``staging``, ``crosschecks``,
``reconcile``, ``issues``.

Reporting: ``sheet_reports``, ``profiling``, ``duplicates``, ``periods``, ``breakdowns``,
``issue_reports``, ``delays``, ``regimes``. Remediation: ``remedies``, ``orphans``.

Change feeds: ``changes``, ``history``, ``sync``, ``causes``.

Estimation and modeling: ``sketches``, ``sampling``, ``features``, ``learning``.

Domain-independent utilities: ``frames``, ``skew``, ``ordered``, ``graph``.
"""
