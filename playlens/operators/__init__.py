"""DataFrame-to-DataFrame building blocks and reports.

``dedup``, ``urls`` and ``daily`` hold the parts of the gold tables;
``channels``, ``audience``, ``visitors``, ``quality`` and ``approx`` are the
reports; ``responses`` and ``cursor`` hold the ingest logic over staged API
responses.
"""
