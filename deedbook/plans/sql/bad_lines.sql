-- The lines that staging can't hold.
-- uses: checked_lines
SELECT line_id, deal_feed.raw_id, reason FROM checked_lines JOIN deal_feed USING (line_id) WHERE reason IS NOT NULL
