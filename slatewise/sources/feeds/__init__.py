"""Flatten landed responses from the race, cricket, basketball and odds feeds into tables.

The functions take a batch or streaming DataFrame of payloads with columns ``payload_id``, ``feed``, ``endpoint``,
``params``, ``fetched_at``, ``http_status`` and ``body``. Fetching is handled upstream.
"""
