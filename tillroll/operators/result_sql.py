"""Result SQL, in the DuckDB dialect, for the queries whose result plain
SQL can state exactly.  Raw tables are expected as views under their own
names (``grocery_sales`` and so on).  Money is computed in decimals, like
the Spark jobs, and 2-place means use integer arithmetic so that both
engines round the same exact quotient."""

from __future__ import annotations

STG = """stg_sales AS (
  SELECT SalesID, SalesPersonID, CustomerID, ProductID,
         CAST(COALESCE(Quantity, 0) AS BIGINT) AS Quantity,
         CAST(ROUND(CAST(COALESCE(Discount, 0) AS DECIMAL(38,12)), 2) AS DOUBLE) AS Discount,
         SalesDate, CAST(SalesDate AS DATE) AS SalesDay, TransactionNumber
  FROM grocery_sales WHERE SalesDate IS NOT NULL)"""

GEO = """geo AS (
  SELECT ci.CityID, ci.CityName, co.CountryName
  FROM grocery_cities ci JOIN grocery_countries co ON ci.CountryID = co.CountryID)"""

DIM_CUSTOMERS = GEO + """,
dim_customers AS (
  SELECT DISTINCT c.CustomerID,
         c.FirstName || ' ' || c.LastName || '-' || CAST(c.CustomerID AS VARCHAR) AS CustomerName,
         g.CityName, g.CountryName, c.Address
  FROM grocery_customers c JOIN geo g ON c.CityID = g.CityID)"""

DIM_EMPLOYEES = """dim_employees AS (
  SELECT e.EmployeeID, e.FirstName || ' ' || e.LastName AS EmployeeName,
         CASE WHEN e.Gender = 'M' THEN 'Male' WHEN e.Gender = 'F' THEN 'Female' END AS Gender,
         CAST(e.HireDate AS DATE) AS HireDate, CAST(2025 - year(e.BirthDate) AS INTEGER) AS Age,
         g.CityName, g.CountryName
  FROM grocery_employees e JOIN geo g ON e.CityID = g.CityID)"""

CURRENT_PRODUCTS = """current_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY ModifyDate DESC NULLS LAST,
           Price DESC NULLS LAST, CategoryID DESC NULLS LAST, ProductName DESC NULLS LAST,
           Class DESC NULLS LAST, Resistant DESC NULLS LAST, IsAllergic DESC NULLS LAST,
           VitalityDays DESC NULLS LAST) AS rn
    FROM grocery_products) WHERE rn = 1)"""

DIM_PRODUCTS = CURRENT_PRODUCTS + """,
dim_products AS (
  SELECT p.ProductID, p.ProductName,
         CAST(ROUND(CAST(COALESCE(p.Price, 0) AS DECIMAL(38,12)), 4) AS DOUBLE) AS Price,
         c.CategoryName, p.Class, p.Resistant, p.IsAllergic, p.VitalityDays
  FROM current_products p JOIN grocery_categories c ON p.CategoryID = c.CategoryID)"""


def net(q="Quantity", p="Price", d="Discount"):
    return (f"(CAST({q} AS DECIMAL(18,0)) * CAST({p} AS DECIMAL(18,4)) "
            f"* (1 - CAST({d} AS DECIMAL(8,2))))")


def gross(q="Quantity", p="Price"):
    return f"(CAST({q} AS DECIMAL(18,0)) * CAST({p} AS DECIMAL(18,4)))"


def round2(num, den, scale=6):
    """Exact half-away-from-zero rounding of num/den to 2 places, where num
    is a decimal with ``scale`` places and den a positive count."""
    a = f"CAST(abs({num}) * {10 ** scale} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT) * {10 ** scale}"
    return (f"CASE WHEN {den} = 0 OR {num} IS NULL THEN NULL ELSE sign({num}) * "
            f"(({a} * 200 + {d}) // (2 * {d})) / 100.0 END")


def ratio2(num, den):
    """Exact 2-place rounding of a ratio of two 6-place decimals."""
    a = f"CAST(abs({num}) * 1000000 AS HUGEINT)"
    b = f"CAST(abs({den}) * 1000000 AS HUGEINT)"
    return (f"CASE WHEN {den} = 0 OR {den} IS NULL OR {num} IS NULL THEN NULL ELSE "
            f"sign({num}) * sign({den}) * (({a} * 200 + {b}) // (2 * {b})) / 100.0 END")


SUMMARY = """fct_sales_summary AS (
  SELECT s.SalesID, s.SalesDate, CAST(year(s.SalesDate) AS INTEGER) AS SalesYear,
         CAST(month(s.SalesDate) AS INTEGER) AS SalesMonth, s.SalesDay,
         CAST(hour(s.SalesDate) AS INTEGER) AS SalesTime, e.EmployeeName AS Employee,
         c.CustomerName AS Customer, p.ProductName, p.CategoryName, c.CityName, c.CountryName,
         s.Quantity, p.Price, s.Discount,
         CAST(ROUND(""" + gross("s.Quantity", "p.Price") + """, 0) AS DOUBLE) AS GrossRevenue,
         CAST(ROUND(""" + net("s.Quantity", "p.Price", "s.Discount") + """, 0) AS DOUBLE) AS NetRevenue
  FROM stg_sales s
  JOIN dim_customers c ON s.CustomerID = c.CustomerID
  JOIN dim_employees e ON s.SalesPersonID = e.EmployeeID
  JOIN dim_products p ON s.ProductID = p.ProductID)"""

PRICED = """priced AS (
  SELECT s.*, p.Price, p.CategoryName, """ + net("s.Quantity", "p.Price", "s.Discount") + """ AS Net
  FROM stg_sales s LEFT JOIN dim_products p ON s.ProductID = p.ProductID)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


ALL_DIMS = (STG, DIM_CUSTOMERS, DIM_EMPLOYEES, DIM_PRODUCTS)
WITH_SUMMARY = with_(*ALL_DIMS, SUMMARY)

STG_SALES_SQL = with_(STG) + "SELECT * FROM stg_sales"
DIM_CUSTOMERS_SQL = with_(DIM_CUSTOMERS) + "SELECT * FROM dim_customers"
DIM_EMPLOYEES_SQL = with_(GEO, DIM_EMPLOYEES) + "SELECT * FROM dim_employees"
DIM_PRODUCTS_SQL = with_(DIM_PRODUCTS) + "SELECT * FROM dim_products"
FCT_SALES_SUMMARY_SQL = WITH_SUMMARY + "SELECT * FROM fct_sales_summary"

FCT_EMPLOYEE_PERFORMANCE_SQL = with_(STG, GEO, DIM_EMPLOYEES, DIM_PRODUCTS, PRICED) + """
SELECT e.EmployeeName, e.CityName AS City, e.CountryName AS Country,
       CAST(count(DISTINCT s.TransactionNumber) AS BIGINT) AS TotalSales,
       CAST(sum(s.Net) AS DOUBLE) AS TotalSaleRev,
       min(s.SalesDate) AS FirstSaleDate, max(s.SalesDate) AS LastSaleDate,
       count(DISTINCT s.TransactionNumber) > 1 AS IsRepeatEmployee
FROM priced s LEFT JOIN dim_employees e ON s.SalesPersonID = e.EmployeeID
GROUP BY e.EmployeeName, e.CityName, e.CountryName"""


def _behavior(compat: bool) -> str:
    factor = "COALESCE(k.K * w.W, 1)" if compat else "1"
    return with_(*ALL_DIMS, PRICED, """base AS (
  SELECT CustomerID, count(DISTINCT TransactionNumber) AS TotalOrders, sum(Net) AS Spent,
         count(Net) AS NetLines, sum(Quantity) AS Units, count(*) AS LinesAll,
         count(*) FILTER (WHERE Discount > 0) AS DiscountLines,
         COALESCE(sum(Net) FILTER (WHERE Discount > 0), 0) AS DiscountNet,
         min(SalesDay) AS FirstPurchaseDate, max(SalesDay) AS LastPurchaseDate
  FROM priced GROUP BY CustomerID)""", """cats AS (
  SELECT CustomerID, CategoryName, count(*) AS n FROM priced
  WHERE CustomerID IS NOT NULL GROUP BY CustomerID, CategoryName)""", """fav AS (
  SELECT CustomerID, CategoryName AS MostFrequentCategory FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC,
           CategoryName ASC NULLS LAST) AS rn FROM cats) WHERE rn = 1)""", """k AS (
  SELECT CustomerID, count(*) AS K FROM cats GROUP BY CustomerID)""", """weekly AS (
  SELECT CustomerID, SalesDay - CAST(dayofweek(SalesDay) AS INTEGER) AS WeekStart,
         count(TransactionNumber) AS Orders, sum(Net) AS Spend
  FROM priced WHERE CustomerID IS NOT NULL GROUP BY 1, 2)""", """w AS (
  SELECT CustomerID, count(*) AS W, sum(Orders) AS WeekOrders, sum(Spend) AS WeekSpend,
         count(Spend) AS SpendWeeks FROM weekly GROUP BY CustomerID)""", """names AS (
  SELECT DISTINCT CustomerID, CustomerName FROM dim_customers)""") + f"""
SELECT n.CustomerName, CAST(b.TotalOrders AS BIGINT) AS TotalOrders,
       CAST(b.Spent * {factor} AS DOUBLE) AS TotalSpent,
       CAST({round2("b.Spent", "b.NetLines")} AS DOUBLE) AS AverageOrderValue,
       CAST({round2("CAST(b.Units AS DECIMAL(38,6))", "b.LinesAll")} AS DOUBLE) AS AverageBasketSize,
       CAST({round2(f"CAST(b.DiscountLines * {factor} AS DECIMAL(38,6))", "b.TotalOrders")} AS DOUBLE) AS DiscountRate,
       CAST({ratio2("b.DiscountNet", "b.Spent")} AS DOUBLE) AS DiscountAmountRate,
       f.MostFrequentCategory,
       CAST({round2("CAST(w.WeekOrders AS DECIMAL(38,6))", "w.W")} AS DOUBLE) AS AverageWeeklyOrders,
       CAST({round2("w.WeekSpend", "w.SpendWeeks")} AS DOUBLE) AS AverageWeeklySpend,
       b.FirstPurchaseDate, b.LastPurchaseDate, b.TotalOrders > 1 AS IsRepeatCustomer
FROM base b LEFT JOIN fav f ON b.CustomerID = f.CustomerID
LEFT JOIN k ON b.CustomerID = k.CustomerID LEFT JOIN w ON b.CustomerID = w.CustomerID
LEFT JOIN names n ON b.CustomerID = n.CustomerID"""


FCT_CUSTOMER_BEHAVIOR_SQL = _behavior(False)
FCT_CUSTOMER_BEHAVIOR_COMPAT_SQL = _behavior(True)


def _top(key_cols: str, order: str, measures: str, n: int = 10) -> str:
    return WITH_SUMMARY + f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS Rank, * FROM (
  SELECT {key_cols}, {measures} FROM fct_sales_summary GROUP BY {key_cols}
  ORDER BY {order} LIMIT {n})"""


REVENUE_SALES = "sum(NetRevenue) AS Revenue, count(*) AS Sales"
TOP_CUSTOMERS_SQL = _top("Customer", "Revenue DESC, Customer ASC NULLS LAST", REVENUE_SALES)
TOP_EMPLOYEES_SQL = _top("Employee", "Revenue DESC, Employee ASC NULLS LAST", REVENUE_SALES)
TOP_CITIES_SQL = _top("CityName, CountryName", "Revenue DESC, CityName ASC NULLS LAST, CountryName ASC NULLS LAST",
                      REVENUE_SALES)
HOT_PRODUCTS_SQL = _top("ProductName", "Units DESC, ProductName ASC NULLS LAST",
                        "CAST(sum(Quantity) AS BIGINT) AS Units, sum(NetRevenue) AS Revenue")

REVENUE_TREND_DAILY_SQL = WITH_SUMMARY + """
SELECT SalesDay, sum(NetRevenue) AS Revenue, sum(GrossRevenue) AS GrossRevenue, count(*) AS Sales
FROM fct_sales_summary GROUP BY SalesDay"""
REVENUE_TREND_WEEKLY_SQL = WITH_SUMMARY + """
SELECT SalesDay - CAST(dayofweek(SalesDay) AS INTEGER) AS WeekStart, sum(NetRevenue) AS Revenue,
       count(*) AS Sales FROM fct_sales_summary GROUP BY 1"""
REVENUE_TREND_MONTHLY_SQL = WITH_SUMMARY + """
SELECT SalesYear, SalesMonth, sum(NetRevenue) AS Revenue, count(*) AS Sales,
       count(DISTINCT Customer) AS Customers FROM fct_sales_summary GROUP BY 1, 2"""
CATEGORY_REVENUE_SHARE_SQL = WITH_SUMMARY + """
SELECT CategoryName, sum(NetRevenue) AS Revenue,
       sum(NetRevenue) / NULLIF((SELECT sum(NetRevenue) FROM fct_sales_summary), 0) AS Share
FROM fct_sales_summary GROUP BY CategoryName"""
SALES_IN_DATE_RANGE_SQL = WITH_SUMMARY + """
SELECT * FROM fct_sales_summary WHERE SalesDay BETWEEN DATE '2018-02-01' AND DATE '2018-02-28'"""
CATEGORY_MONTHLY_TREND_SQL = WITH_SUMMARY + """
SELECT SalesYear, SalesMonth, CategoryName, Revenue, Units,
       Revenue / NULLIF(sum(Revenue) OVER (PARTITION BY SalesYear, SalesMonth), 0) AS MonthShare
FROM (SELECT SalesYear, SalesMonth, CategoryName, sum(NetRevenue) AS Revenue,
             CAST(sum(Quantity) AS BIGINT) AS Units FROM fct_sales_summary GROUP BY 1, 2, 3)"""
HOURLY_SALES_PROFILE_SQL = WITH_SUMMARY + """
SELECT SalesTime, count(*) AS Sales, sum(NetRevenue) AS Revenue,
       sum(NetRevenue) / count(*) AS AverageRevenue, count(DISTINCT SalesDay) AS Days
FROM fct_sales_summary GROUP BY SalesTime"""
EMPLOYEE_MONTHLY_TOP3_SQL = WITH_SUMMARY + """
SELECT SalesYear, SalesMonth, Rank, Employee, Revenue, Sales FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY SalesYear, SalesMonth
         ORDER BY Revenue DESC, Employee ASC) AS INTEGER) AS Rank FROM (
    SELECT SalesYear, SalesMonth, Employee, sum(NetRevenue) AS Revenue, count(*) AS Sales
    FROM fct_sales_summary WHERE Employee IS NOT NULL GROUP BY 1, 2, 3)) WHERE Rank <= 3"""

ORDER_VALUE_SEGMENTS_SQL = FCT_CUSTOMER_BEHAVIOR_SQL.replace(
    "\nSELECT n.CustomerName", "\n, behavior AS (SELECT n.CustomerName", 1) + """)
, ranked AS (
  SELECT AverageOrderValue AS v, row_number() OVER (ORDER BY AverageOrderValue) AS rn,
         count(*) OVER () AS n FROM behavior WHERE AverageOrderValue IS NOT NULL)
, bounds AS (
  SELECT min(v) FILTER (WHERE rn >= ceil(0.25 * n)) AS b1, min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS b2,
         min(v) FILTER (WHERE rn >= ceil(0.75 * n)) AS b3 FROM ranked)
SELECT Band, count(*) AS Customers, min(AverageOrderValue) AS MinValue,
       max(AverageOrderValue) AS MaxValue, sum(TotalSpent) AS TotalSpent FROM (
  SELECT b.*, CAST(CASE WHEN AverageOrderValue IS NULL THEN NULL WHEN AverageOrderValue <= b1 THEN 1
         WHEN AverageOrderValue <= b2 THEN 2 WHEN AverageOrderValue <= b3 THEN 3 ELSE 4 END AS INTEGER) AS Band
  FROM behavior b, bounds) GROUP BY Band"""
REPEAT_CUSTOMERS_SQL = FCT_CUSTOMER_BEHAVIOR_SQL.replace(
    "\nSELECT n.CustomerName", "\n, behavior AS (SELECT n.CustomerName", 1) + """)
SELECT IsRepeatCustomer, count(*) AS Customers, sum(TotalSpent) AS TotalSpent,
       sum(TotalSpent) / count(*) AS AverageSpent,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM behavior) AS CustomerShare
FROM behavior GROUP BY IsRepeatCustomer"""

WEEKLY_CUSTOMER_ACTIVITY_SQL = with_(STG, DIM_PRODUCTS, PRICED) + """
SELECT CustomerID, SalesDay - CAST(dayofweek(SalesDay) AS INTEGER) AS WeekStart, count(*) AS Lines,
       count(TransactionNumber) AS WeeklyOrders, CAST(sum(Net) AS DOUBLE) AS WeeklySpend
FROM priced WHERE CustomerID IS NOT NULL GROUP BY 1, 2"""
TRANSACTION_SUMMARY_SQL = with_(STG, DIM_PRODUCTS, PRICED) + """
SELECT TransactionNumber, count(*) AS Lines, CAST(sum(Quantity) AS BIGINT) AS Units,
       CAST(sum(Net) AS DOUBLE) AS NetRevenue, min(SalesDate) AS FirstSaleTime,
       max(SalesDate) AS LastSaleTime, count(DISTINCT CustomerID) AS Customers
FROM priced WHERE TransactionNumber IS NOT NULL GROUP BY TransactionNumber"""
DAILY_BASKET_METRICS_SQL = with_(STG, DIM_PRODUCTS, PRICED) + """
SELECT SalesDay, count(DISTINCT TransactionNumber) AS Baskets, count(*) AS Lines,
       CAST(sum(Quantity) AS BIGINT) AS Units, CAST(sum(Net) AS DOUBLE) AS NetRevenue,
       count(*) / count(DISTINCT TransactionNumber) AS LinesPerBasket,
       CAST(sum(Net) AS DOUBLE) / count(DISTINCT TransactionNumber) AS RevenuePerBasket
FROM priced WHERE TransactionNumber IS NOT NULL GROUP BY SalesDay"""
BASKET_SIZE_DISTRIBUTION_SQL = with_(STG) + """
SELECT BasketLines, count(*) AS Transactions, count(*) / sum(count(*)) OVER () AS Share
FROM (SELECT TransactionNumber, count(*) AS BasketLines FROM stg_sales
      WHERE TransactionNumber IS NOT NULL GROUP BY 1) GROUP BY BasketLines"""
DISCOUNT_EFFECT_BY_CATEGORY_SQL = with_(STG, DIM_PRODUCTS) + f"""
SELECT CategoryName, count(*) AS Lines, count(*) FILTER (WHERE Discount > 0) AS DiscountedLines,
       CAST(sum({gross("s.Quantity", "p.Price")}) AS DOUBLE) AS GrossRevenue,
       CAST(sum({net("s.Quantity", "p.Price", "s.Discount")}) AS DOUBLE) AS NetRevenue,
       CAST(sum({gross("s.Quantity", "p.Price")}) - sum({net("s.Quantity", "p.Price", "s.Discount")}) AS DOUBLE) AS DiscountGiven,
       count(*) FILTER (WHERE Discount > 0) / count(*) AS DiscountedShare
FROM stg_sales s JOIN dim_products p ON s.ProductID = p.ProductID GROUP BY CategoryName"""
INACTIVE_CUSTOMERS_SQL = with_(STG, DIM_CUSTOMERS) + """
SELECT DISTINCT CustomerID, CustomerName FROM dim_customers
WHERE CustomerID NOT IN (SELECT CustomerID FROM stg_sales WHERE CustomerID IS NOT NULL)"""
NEW_CUSTOMERS_WEEKLY_SQL = with_(STG, """lines AS (
  SELECT CustomerID, SalesDay - CAST(dayofweek(SalesDay) AS INTEGER) AS WeekStart FROM stg_sales
  WHERE CustomerID IS NOT NULL)""", """firsts AS (
  SELECT CustomerID, min(SalesDay) AS FirstDay FROM stg_sales WHERE CustomerID IS NOT NULL GROUP BY 1)""") + """
SELECT a.WeekStart, a.ActiveCustomers, COALESCE(n.NewCustomers, 0) AS NewCustomers,
       a.ActiveCustomers - COALESCE(n.NewCustomers, 0) AS ReturningCustomers
FROM (SELECT WeekStart, count(DISTINCT CustomerID) AS ActiveCustomers FROM lines GROUP BY 1) a
LEFT JOIN (SELECT FirstDay - CAST(dayofweek(FirstDay) AS INTEGER) AS WeekStart, count(*) AS NewCustomers
           FROM firsts GROUP BY 1) n ON a.WeekStart = n.WeekStart"""
CUSTOMER_COHORT_RETENTION_SQL = with_(STG, """cohorts AS (
  SELECT CustomerID, date_trunc('month', min(SalesDay)) AS CohortMonth FROM stg_sales
  WHERE CustomerID IS NOT NULL GROUP BY 1)""", """months AS (
  SELECT DISTINCT CustomerID, date_trunc('month', SalesDay) AS M FROM stg_sales
  WHERE CustomerID IS NOT NULL)""") + """
SELECT CAST(c.CohortMonth AS DATE) AS CohortMonth,
       CAST(date_diff('month', c.CohortMonth, m.M) AS INTEGER) AS MonthsSince,
       (SELECT count(*) FROM cohorts c2 WHERE c2.CohortMonth = c.CohortMonth) AS CohortSize,
       count(*) AS ActiveCustomers,
       count(*) / (SELECT count(*) FROM cohorts c2 WHERE c2.CohortMonth = c.CohortMonth) AS RetentionRate
FROM months m JOIN cohorts c ON m.CustomerID = c.CustomerID GROUP BY c.CohortMonth, m.M"""
PURCHASE_INTERVAL_SQL = with_(STG) + """
SELECT CustomerID, count(*) AS Lines,
       CASE WHEN count(*) > 1 THEN CAST(date_diff('day', min(SalesDay), max(SalesDay)) AS DOUBLE)
            / (count(*) - 1) END AS AveragePurchaseInterval
FROM stg_sales WHERE CustomerID IS NOT NULL GROUP BY CustomerID"""
FAVOURITE_CATEGORY_SQL = with_(STG, DIM_PRODUCTS, PRICED) + """
SELECT CustomerID, CategoryName AS FavouriteCategory, n AS CategoryLines, TotalLines FROM (
  SELECT *, CAST(sum(n) OVER (PARTITION BY CustomerID) AS BIGINT) AS TotalLines,
         row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC, CategoryName ASC NULLS LAST) AS rn
  FROM (SELECT CustomerID, CategoryName, count(*) AS n FROM priced WHERE CustomerID IS NOT NULL
        GROUP BY 1, 2)) WHERE rn = 1"""
PREVIEW_SAMPLE_SQL = with_(STG) + """
SELECT CAST(row_number() OVER (ORDER BY SalesID NULLS FIRST, SalesPersonID NULLS FIRST,
         CustomerID NULLS FIRST, ProductID NULLS FIRST, Quantity NULLS FIRST, Discount NULLS FIRST,
         SalesDate NULLS FIRST, SalesDay NULLS FIRST, TransactionNumber NULLS FIRST) AS INTEGER) AS RowNumber, *
FROM (SELECT * FROM stg_sales ORDER BY SalesID NULLS FIRST, SalesPersonID NULLS FIRST,
      CustomerID NULLS FIRST, ProductID NULLS FIRST, Quantity NULLS FIRST, Discount NULLS FIRST,
      SalesDate NULLS FIRST, SalesDay NULLS FIRST, TransactionNumber NULLS FIRST LIMIT 100)"""

APPLY_DECIMAL_PROFILE_SQL = """
SELECT TRY_CAST(ProductID AS INTEGER) AS ProductID, ProductName,
       TRY_CAST(ROUND(CAST(Price AS DECIMAL(38,10)), 0) AS DECIMAL(4,0)) AS Price,
       TRY_CAST(CategoryID AS INTEGER) AS CategoryID, Class, CAST(ModifyDate AS DATE) AS ModifyDate,
       Resistant, IsAllergic,
       TRY_CAST(ROUND(CAST(VitalityDays AS DECIMAL(38,10)), 0) AS DECIMAL(3,0)) AS VitalityDays
FROM grocery_products"""
PRODUCT_LATEST_VERSION_SQL = with_(CURRENT_PRODUCTS) + """
SELECT c.*, v.Versions FROM current_products c JOIN (
  SELECT ProductID, count(*) AS Versions FROM (SELECT DISTINCT * FROM grocery_products) GROUP BY 1) v
  ON c.ProductID = v.ProductID"""
CUSTOMER_KEY_CONFLICTS_SQL = """
SELECT CustomerID, CAST(sum(n) AS BIGINT) AS Copies, count(*) AS Versions, count(*) > 1 AS Conflicting FROM (
  SELECT CustomerID, FirstName, MiddleInitial, LastName, CityID, Address, count(*) AS n
  FROM grocery_customers GROUP BY ALL) GROUP BY CustomerID HAVING sum(n) > 1"""
_SALES_COLS = ["SalesPersonID", "CustomerID", "ProductID", "Quantity", "Discount", "TotalPrice",
               "SalesDate", "TransactionNumber"]
DUPLICATE_SALES_KEYS_SQL = """
SELECT SalesID, CAST(sum(n) AS BIGINT) AS Copies, count(*) AS Versions, count(*) > 1 AS Conflicting,
       CAST(""" + " + ".join(
    f"(CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN 1 ELSE 0 END)"
    for c in _SALES_COLS) + """ AS INTEGER) AS DifferingColumns
FROM (SELECT *, count(*) AS n FROM grocery_sales GROUP BY ALL) GROUP BY SalesID HAVING sum(n) > 1"""

PURCHASE_FREQUENCY_SQL = with_(STG) + """
SELECT CustomerID, ProductID, count(*) AS frequency FROM stg_sales GROUP BY 1, 2"""
MART_RECOMMEND_FROM_TOP_BOUGHT_SQL = with_(STG, DIM_CUSTOMERS, DIM_PRODUCTS, """top AS (
  SELECT CustomerID,
         max(CASE WHEN rn = 1 THEN ProductID END) AS r1, max(CASE WHEN rn = 2 THEN ProductID END) AS r2,
         max(CASE WHEN rn = 3 THEN ProductID END) AS r3 FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY frequency DESC, ProductID) AS rn
    FROM (SELECT CustomerID, ProductID, count(*) AS frequency FROM stg_sales
          WHERE CustomerID IS NOT NULL AND ProductID IS NOT NULL GROUP BY 1, 2))
  WHERE rn <= 3 GROUP BY CustomerID)""") + """
SELECT DISTINCT n.CustomerName, p1.ProductName AS RecommendProduct1, p2.ProductName AS RecommendProduct2,
       p3.ProductName AS RecommendProduct3
FROM top t LEFT JOIN dim_products p1 ON t.r1 = p1.ProductID LEFT JOIN dim_products p2 ON t.r2 = p2.ProductID
LEFT JOIN dim_products p3 ON t.r3 = p3.ProductID
LEFT JOIN (SELECT DISTINCT CustomerID, CustomerName FROM dim_customers) n ON t.CustomerID = n.CustomerID"""


def _rfm(compat: bool) -> str:
    value = ("CAST(s.Quantity AS DECIMAL(18,0)) * CAST(p.Price AS DECIMAL(20,6)) * CAST(s.Discount AS DECIMAL(12,8))"
             if compat else
             "CAST(s.Quantity AS DECIMAL(18,0)) * CAST(p.Price AS DECIMAL(20,6)) * (1 - CAST(s.Discount AS DECIMAL(12,8)))")
    return with_(CURRENT_PRODUCTS, f"""joined AS (
  SELECT s.*, p.Price, {value} AS m FROM grocery_sales s JOIN current_products p ON s.ProductID = p.ProductID
  WHERE s.SalesID IS NOT NULL AND s.SalesPersonID IS NOT NULL AND s.CustomerID IS NOT NULL
    AND s.ProductID IS NOT NULL AND s.Quantity IS NOT NULL AND s.Discount IS NOT NULL
    AND s.TotalPrice IS NOT NULL AND s.SalesDate IS NOT NULL AND s.TransactionNumber IS NOT NULL)""") + """
SELECT CustomerID,
       CAST(date_diff('day', CAST(max(SalesDate) FILTER (WHERE Quantity > 0) AS DATE),
            CAST((SELECT max(SalesDate) FROM joined) AS DATE)) AS INTEGER) AS Recency,
       count(DISTINCT SalesID) FILTER (WHERE Quantity > 0) AS Frequency,
       CAST(sum(m) AS DOUBLE) AS Monetary
FROM joined GROUP BY CustomerID HAVING count(*) FILTER (WHERE Quantity > 0) > 0"""


RFM_FEATURES_SQL = _rfm(False)
RFM_FEATURES_COMPAT_SQL = _rfm(True)

LANDING_AUDIT_SQL = """
SELECT f.FileName, m.ExpectedRows, l.FileName IS NOT NULL AS Arrived,
       CAST(COALESCE(l.DataRows, 0) AS BIGINT) AS DataRows,
       COALESCE(l.FileName IS NOT NULL AND l.DataRows = m.ExpectedRows, false) AS Complete
FROM (SELECT FileName FROM landing_manifest UNION SELECT FileName FROM landing_lines) f
LEFT JOIN (SELECT FileName, max(ExpectedRows) AS ExpectedRows FROM landing_manifest GROUP BY 1) m
  ON f.FileName = m.FileName
LEFT JOIN (SELECT FileName, count(*) FILTER (WHERE LineNumber > 1 AND Line <> '') AS DataRows
           FROM landing_lines GROUP BY 1) l ON f.FileName = l.FileName"""

ELT_DAILY_RUN_SQL = with_(*ALL_DIMS, SUMMARY) + """
SELECT 'stg_sales' AS TableName, count(*) AS RowCount FROM stg_sales
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_employees', count(*) FROM dim_employees
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fct_sales_summary', count(*) FROM fct_sales_summary
UNION ALL SELECT 'fct_employee_performance', count(*) FROM (
  SELECT DISTINCT e.EmployeeName, e.CityName, e.CountryName
  FROM stg_sales s LEFT JOIN dim_employees e ON s.SalesPersonID = e.EmployeeID)
UNION ALL SELECT 'fct_customer_behavior', count(*) FROM (SELECT DISTINCT CustomerID FROM stg_sales) b
  LEFT JOIN (SELECT DISTINCT CustomerID, CustomerName FROM dim_customers) n ON b.CustomerID = n.CustomerID"""

DELTA = """batch AS (
  SELECT DISTINCT SalesID, SalesPersonID, CustomerID, ProductID,
         CAST(COALESCE(Quantity, 0) AS BIGINT) AS Quantity,
         CAST(ROUND(CAST(COALESCE(Discount, 0) AS DECIMAL(38,12)), 2) AS DOUBLE) AS Discount,
         SalesDate, CAST(SalesDate AS DATE) AS SalesDay, TransactionNumber
  FROM grocery_sales_delta WHERE SalesDate IS NOT NULL)"""
ACCEPTED = """accepted AS (
  SELECT * FROM batch WHERE SalesID IN (SELECT SalesID FROM batch GROUP BY 1 HAVING count(*) = 1))"""
SALES_INCREMENTAL_MERGE_SQL = with_(STG, DELTA, ACCEPTED) + """
SELECT * FROM stg_sales WHERE SalesID NOT IN (SELECT SalesID FROM accepted)
UNION ALL SELECT * FROM accepted"""
SALES_MERGE_RESTART_SQL = SALES_INCREMENTAL_MERGE_SQL
SALES_MERGE_AUDIT_SQL = with_(STG, DELTA, """per_key AS (
  SELECT SalesID, count(*) AS BatchRows, max(SalesDay) AS Day FROM batch GROUP BY 1)""", """t AS (
  SELECT s.SalesID, min(s.SalesDay) AS OldDay, count(*) AS TRows,
         count(*) FILTER (WHERE b.SalesID IS NOT NULL
           AND s.SalesPersonID IS NOT DISTINCT FROM b.SalesPersonID
           AND s.CustomerID IS NOT DISTINCT FROM b.CustomerID AND s.ProductID IS NOT DISTINCT FROM b.ProductID
           AND s.Quantity IS NOT DISTINCT FROM b.Quantity AND s.Discount IS NOT DISTINCT FROM b.Discount
           AND s.SalesDate IS NOT DISTINCT FROM b.SalesDate AND s.SalesDay IS NOT DISTINCT FROM b.SalesDay
           AND s.TransactionNumber IS NOT DISTINCT FROM b.TransactionNumber) AS TSame
  FROM stg_sales s LEFT JOIN (SELECT * FROM batch WHERE SalesID IN
       (SELECT SalesID FROM per_key WHERE BatchRows = 1)) b ON s.SalesID = b.SalesID
  WHERE s.SalesID IN (SELECT SalesID FROM per_key) GROUP BY s.SalesID)""") + """
SELECT k.SalesID, k.BatchRows,
       CASE WHEN k.BatchRows > 1 THEN 'rejected' WHEN t.TRows IS NULL THEN 'insert'
            WHEN t.TSame = t.TRows THEN 'unchanged' ELSE 'update' END AS Action,
       t.OldDay, CASE WHEN k.BatchRows = 1 THEN k.Day END AS NewDay
FROM per_key k LEFT JOIN t ON k.SalesID = t.SalesID"""

MERGE_REWRITE_COST_SQL = with_(STG, DELTA, ACCEPTED, """days AS (
  SELECT SalesDay FROM stg_sales WHERE SalesID IN (SELECT SalesID FROM accepted)
  UNION SELECT SalesDay FROM accepted)""", """after_rows AS (
  SELECT SalesDay FROM stg_sales WHERE SalesDay IN (SELECT SalesDay FROM days)
    AND SalesID NOT IN (SELECT SalesID FROM accepted)
  UNION ALL SELECT SalesDay FROM accepted)""") + """
SELECT d.SalesDay,
       (SELECT count(*) FROM stg_sales s WHERE s.SalesDay = d.SalesDay) AS RowsBefore,
       (SELECT count(*) FROM after_rows a WHERE a.SalesDay = d.SalesDay) AS RowsAfter
FROM days d"""
STREAM_SALES_DISTINCT_SQL = "SELECT DISTINCT * FROM grocery_sales"
STREAM_DAILY_REVENUE_SQL = with_(STG, DIM_PRODUCTS, PRICED) + """
SELECT SalesDay, count(*) AS Lines, CAST(sum(Quantity) AS BIGINT) AS Units,
       CAST(sum(Net) AS DOUBLE) AS NetRevenue FROM priced GROUP BY SalesDay"""
STREAM_WEEKLY_CUSTOMER_ACTIVITY_SQL = WEEKLY_CUSTOMER_ACTIVITY_SQL

_RAW_COLUMNS = {
    "grocery_sales": ["SalesID", "SalesPersonID", "CustomerID", "ProductID", "Quantity", "Discount",
                      "TotalPrice", "SalesDate", "TransactionNumber"],
    "grocery_customers": ["CustomerID", "FirstName", "MiddleInitial", "LastName", "CityID", "Address"],
    "grocery_employees": ["EmployeeID", "FirstName", "MiddleInitial", "LastName", "BirthDate", "Gender",
                          "CityID", "HireDate"],
    "grocery_products": ["ProductID", "ProductName", "Price", "CategoryID", "Class", "ModifyDate",
                         "Resistant", "IsAllergic", "VitalityDays"],
}
RAW_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS TableName, '{c}' AS ColumnName, count(*) AS Rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS NullValues, count(DISTINCT {c}) AS DistinctValues, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS NullShare FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for c in cols)


def _orphans(key: str, raw_table: str, raw_key: str, dim: str, dim_key: str) -> str:
    return f"""SELECT '{key}' AS KeyName,
  count(*) FILTER (WHERE s.{key} IS NULL) AS NullLines,
  count(*) FILTER (WHERE s.{key} IS NOT NULL AND r.id IS NULL) AS UnknownLines,
  count(DISTINCT CASE WHEN s.{key} IS NOT NULL AND r.id IS NULL THEN s.{key} END) AS UnknownIds,
  count(*) FILTER (WHERE r.id IS NOT NULL AND d.id IS NULL) AS DroppedLines,
  count(*) FILTER (WHERE d.id IS NOT NULL) AS GoodLines
FROM stg_sales s
LEFT JOIN (SELECT DISTINCT {raw_key} AS id FROM {raw_table}) r ON s.{key} = r.id
LEFT JOIN (SELECT DISTINCT {dim_key} AS id FROM {dim}) d ON s.{key} = d.id"""


ORPHAN_KEYS_REPORT_SQL = with_(*ALL_DIMS) + "\nUNION ALL ".join([
    _orphans("CustomerID", "grocery_customers", "CustomerID", "dim_customers", "CustomerID"),
    _orphans("SalesPersonID", "grocery_employees", "EmployeeID", "dim_employees", "EmployeeID"),
    _orphans("ProductID", "grocery_products", "ProductID", "dim_products", "ProductID"),
])


REVENUE_AT_SALE_TIME_PRICES_SQL = with_(STG) + f"""
, lines AS (SELECT row_number() OVER () AS line, ProductID, Quantity, Discount, SalesDate FROM stg_sales),
priced AS (
  SELECT l.*, CAST(ROUND(CAST(COALESCE(p.Price, 0) AS DECIMAL(38,12)), 4) AS DOUBLE) AS Price,
    row_number() OVER (PARTITION BY line ORDER BY
      CASE WHEN COALESCE(p.ModifyDate <= l.SalesDate, TRUE) THEN 0 ELSE 1 END,
      CASE WHEN p.ModifyDate <= l.SalesDate THEN p.ModifyDate END DESC NULLS LAST,
      p.ModifyDate ASC NULLS FIRST, p.Price DESC NULLS LAST) AS sold_rank,
    row_number() OVER (PARTITION BY line ORDER BY p.ModifyDate DESC NULLS LAST, p.Price DESC NULLS LAST) AS now_rank
  FROM lines l JOIN grocery_products p ON l.ProductID = p.ProductID)
SELECT ProductID, count(*) FILTER (WHERE sold_rank = 1) AS Lines,
  CAST(SUM({net()}) FILTER (WHERE sold_rank = 1) AS DOUBLE) AS RevenueWhenSold,
  CAST(SUM({net()}) FILTER (WHERE now_rank = 1) AS DOUBLE) AS RevenueCurrent
FROM priced GROUP BY ProductID"""

PRODUCT_COMPANIONS_SQL = with_(STG) + """
, held AS (SELECT DISTINCT TransactionNumber AS basket, ProductID AS product FROM stg_sales
  WHERE TransactionNumber IS NOT NULL AND ProductID IS NOT NULL),
sizes AS (SELECT product, count(*) AS baskets FROM held GROUP BY product),
pairs AS (SELECT a.product AS ProductID, b.product AS CompanionID, count(*) AS SharedBaskets
  FROM held a JOIN held b ON a.basket = b.basket AND a.product <> b.product GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY ProductID ORDER BY SharedBaskets DESC, CompanionID)
  AS INTEGER) AS Rank FROM pairs)
SELECT ProductID, Rank, CompanionID, SharedBaskets, SharedBaskets / s.baskets AS Confidence,
  SharedBaskets / s.baskets / (o.baskets / (SELECT count(DISTINCT basket) FROM held)) AS Lift
FROM ranked JOIN sizes s ON ProductID = s.product JOIN sizes o ON CompanionID = o.product WHERE Rank <= 3"""


ACCEPTED = """{name} AS (
  SELECT DISTINCT SalesID, SalesPersonID, CustomerID, ProductID, CAST(COALESCE(Quantity, 0) AS BIGINT) AS Quantity,
    CAST(ROUND(CAST(COALESCE(Discount, 0) AS DECIMAL(38,12)), 2) AS DOUBLE) AS Discount,
    SalesDate, CAST(SalesDate AS DATE) AS SalesDay, TransactionNumber
  FROM {table} WHERE SalesDate IS NOT NULL),
{name}_once AS (SELECT * FROM {name} WHERE SalesID IN (SELECT SalesID FROM {name} GROUP BY SalesID HAVING count(*) = 1))"""
BOTH_BATCHES = (ACCEPTED.format(name="first", table="grocery_sales_delta"),
                ACCEPTED.format(name="second", table="grocery_sales_delta_2"))

SALES_BACKLOG_MERGE_SQL = with_(STG, *BOTH_BATCHES) + """
SELECT * FROM stg_sales WHERE SalesID NOT IN (SELECT SalesID FROM first_once UNION SELECT SalesID FROM second_once)
UNION ALL SELECT * FROM first_once WHERE SalesID NOT IN (SELECT SalesID FROM second_once)
UNION ALL SELECT * FROM second_once"""

SALES_BATCH_WITHDRAWAL_SQL = with_(STG, BOTH_BATCHES[1]) + """
SELECT * FROM stg_sales WHERE SalesID NOT IN (SELECT SalesID FROM second_once)
UNION ALL SELECT * FROM second_once"""


SALES_CUBE_SQL = WITH_SUMMARY + """
SELECT SalesYear, SalesMonth, CountryName, CityName, CategoryName, SUM(NetRevenue) AS Revenue,
  CAST(SUM(Quantity) AS BIGINT) AS Units, count(*) AS Sales, count(DISTINCT Customer) AS Customers
FROM fct_sales_summary GROUP BY GROUPING SETS (
  (SalesYear, SalesMonth, CountryName, CityName, CategoryName), (SalesYear, SalesMonth, CountryName, CategoryName),
  (SalesYear, SalesMonth, CategoryName), (SalesYear, SalesMonth, CountryName, CityName), (SalesYear, SalesMonth, CountryName),
  (SalesYear, SalesMonth), (CountryName, CityName, CategoryName), (CountryName, CategoryName), (CategoryName),
  (CountryName, CityName), (CountryName), ()) HAVING count(*) > 0"""


def result_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every ``*_SQL`` constant here."""
    return {name[:-4].lower(): value for name, value in globals().items()
            if name.endswith("_SQL") and isinstance(value, str)}
