-- Each shown line once for every saved selection that it passes.
SELECT selection_id, min_sales, line.*
FROM report_selections AS saved
JOIN shown_lines AS line
  ON (saved.order_year IS NULL OR saved.order_year = line.order_year)
 AND (coalesce(len(provinces), 0) = 0
      OR coalesce(list_contains(provinces, province), false) <> coalesce(provinces_inverted, false))
 AND (coalesce(len(segments), 0) = 0 OR list_contains(segments, customer_segment))
 AND (coalesce(len(price_tiers), 0) = 0 OR list_contains(price_tiers, price_tier))
 AND (clicked_channel IS NULL OR clicked_channel = order_channel)
 AND (clicked_category IS NULL OR clicked_category = category)
