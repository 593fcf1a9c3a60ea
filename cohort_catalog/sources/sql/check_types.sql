SELECT release, file, column_name, cell AS value, expected, count(*) AS n_rows FROM misfit_cells GROUP BY ALL
