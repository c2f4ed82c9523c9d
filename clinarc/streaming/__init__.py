"""Structured Streaming jobs: incremental landing of HL7 and C-CDA feeds, Silver
follow-up appends and Gold refresh."""
