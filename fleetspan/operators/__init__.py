"""DataFrame-to-DataFrame operators over traces and profiles.

They compose with ``DataFrame.transform`` and expect these schemas:

* *lines*: ``line``, plus ``line_id`` and ``file_name`` for the audits
* *intervals*: ``node_id``, ``event_type``, ``start_time``, ``end_time``
* *profiles*: ``node_id``, ``avg_hours_per_day``, ``active_span_days``, ``start_epoch``,
  ``end_epoch``
* *activity*: see ``activity.compute_machine_activity``
* *pieces*: see ``sessions.build_session_pieces``
"""
