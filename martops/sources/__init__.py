"""Sources and sinks: tables, event API pages, crawled pages, stages and outboxes."""
