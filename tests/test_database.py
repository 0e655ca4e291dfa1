"""Tests for relational database access over JDBC."""

import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from tests.shops import order

pytestmark = pytest.mark.slow

# Stub JDBC driver that never connects and only throws an exception to show that it was called.
STUB_CLASS = """
import java.sql.*;
public class Stub implements Driver {
    static { try { DriverManager.registerDriver(new Stub()); } catch (SQLException e) { throw new Error(e); } }
    public Connection connect(String url, java.util.Properties p) throws SQLException {
        if (acceptsURL(url)) throw new SQLException("reached the stub");
        return null;
    }
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:stub:"); }
    public DriverPropertyInfo[] getPropertyInfo(String url, java.util.Properties p) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""
STUB_CLIENT = """
import sys
import pytest
from tillwise.session import build_session
from tillwise.sources.database import Database

spark = build_session("local[1]", {"spark.jars": sys.argv[1]})
database = Database.from_environment(spark, {"TILLWISE_JDBC_URL": "jdbc:stub:shop", "TILLWISE_JDBC_CLASS": "Stub"})
for use in (lambda: database.drop(["mart_rfm"]), lambda: database.read("raw_orders", "order_id")):
    with pytest.raises(Exception, match="reached the stub"):
        use()
"""


@pytest.mark.skipif(not shutil.which("javac"), reason="The stub needs a Java compiler")
def test_loads_jdbc_driver_from_submitted_jar(tmp_path):
    (tmp_path / "Stub.java").write_text(STUB_CLASS)
    subprocess.run(["javac", "Stub.java"], cwd=tmp_path, check=True)
    subprocess.run(["jar", "cf", "stub.jar", "Stub.class"], cwd=tmp_path, check=True)
    client_command = [sys.executable, "-c", STUB_CLIENT, str(tmp_path / "stub.jar")]
    subprocess.run(
        client_command, cwd=Path(__file__).parents[1], check=True, timeout=300
    )
