-- The sentence for a tested row. Going through text and decimals rounds halves away from zero.
CASE WHEN NOT enough THEN format(
         'Insufficient sample size (need >={} per variant, got control={}, treatment={})',
         minimum, control_users, treatment_users)
     ELSE format(
         CASE WHEN NOT is_significant
                  THEN 'Not statistically significant (p={0:.4f} >= {1}). '
                       || 'Cannot confidently attribute the observed {2}% change to the treatment.'
              WHEN low > 0
                  THEN 'Statistically significant positive effect (p={0:.4f}). Treatment '
                       || 'increases conversion by {2}% ({3}% CI: [{4:+.4f}, {5:+.4f}]).'
              WHEN high < 0
                  THEN 'Statistically significant NEGATIVE effect (p={0:.4f}). '
                       || 'Treatment decreases conversion by {2}%.'
              ELSE 'Significant result (p={0:.4f}) but confidence interval crosses zero '
                   || '[{4:+.4f}, {5:+.4f}]. Effect direction uncertain.' END,
         p, printf('%.10g', 1 - level),
         if(lift < 0, '-', '+') || round(abs(lift)::VARCHAR::DECIMAL(35, 22) * 100, 1),
         printf('%.10g', 100 * level), low, high) END
