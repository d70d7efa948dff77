"""The batch pipeline that loads source data into Raw, quarantine, Silver and Gold and audits it."""
