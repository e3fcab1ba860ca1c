-- uses: replay, silver
-- Raw date and amount texts of kept records that did not parse.
SELECT l.project_id, 'boardapprovaldate' AS field, l.boardapprovaldate AS raw_value FROM latest l JOIN silver s USING (project_id)
  WHERE l.boardapprovaldate <> '' AND s.approval_date IS NULL
UNION ALL
SELECT l.project_id, 'closingdate', l.closingdate FROM latest l JOIN silver s USING (project_id)
  WHERE l.closingdate <> '' AND s.closing_date IS NULL
UNION ALL
SELECT l.project_id, 'totalamt', l.totalamt FROM latest l JOIN silver s USING (project_id)
  WHERE l.totalamt <> '' AND s.commitment_usd IS NULL
