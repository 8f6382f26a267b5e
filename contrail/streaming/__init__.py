"""The speed layer: decode live messages, append them to the real-time table,
and keep running metrics, hourly windows, alerts and de-duplicated copies."""
