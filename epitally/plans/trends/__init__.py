"""Epidemiological indicators: rates, growth, outbreaks and distribution summaries."""
